"""Plans: warehouse and mart loads, the nightly pipeline and runnable jobs."""
