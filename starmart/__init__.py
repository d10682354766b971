"""starmart: dimensional ELT on Spark.

Ingests dated CSV drops, cleans mixed-format text into typed values, keeps a
versioned customer dimension with surrogate keys, loads sales and service
facts under constraint checks, and maintains revenue and service-priority
marts with rerunnable key upserts. Everything runs as Spark DataFrame, SQL
and Structured Streaming plans.
"""

__version__ = "0.1.0"
