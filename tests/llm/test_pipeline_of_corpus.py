"""The whole chain from documents to tokens on a small table with copies and odd rows."""

from __future__ import annotations

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline


def test_every_stage_keeps_columns_and_clean_documents(spark, tmp_path):
    rnd = random.Random(5)
    text = lambda: " ".join(rnd.choice(["the", "of", "and"]) if i % 4 == 0 else f"w{rnd.randrange(9999)}" for i in range(60))
    clean = [text() for _ in range(30)]
    texts = clean + clean[:10] + [clean[0].replace("the", "The", 1), None, "", "short text", "# | " * 50]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns == docs.columns, name
    assert sorted(r.doc_id for r in left.collect()) == list(range(30))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(range(30)) and all(r.n_tokens > 60 for r in tokens)
