"""Every stage's decisions take effect. All texts and the credential are made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from seamline.llm import packing


def test_clean_documents_stay_and_others_go(spark, scratch_dir):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    documents = {i: text(40) for i in range(30)}
    passage, credential = text(12), "Zq81kfPw03LmXv77"
    documents |= {30: documents[3], 31: f"{text(9)} {passage} {text(9)}", 32: f"{text(20)} password = {credential} end"}
    documents |= {100 + i: f"{text(15)} worthless filthy {text(15)}" for i in range(20)} | {200: None, 201: text(3000)}
    rows = [(i, x, "web", len(x or "")) for i, x in documents.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(100 <= i < 120)) for i in documents if i not in (115, 116)],
                                        "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in got} == {*range(30), 32, 200, 201}
    plain = Tokenizer.from_str(packing.tokenizer_text())
    ids = [x for r in sorted(got, key=lambda r: r["start"]) if r["doc_id"] == 32 for x in np.frombuffer(r["ids"], "<u4")]
    redacted = plain.decode(ids).replace("</w>", "").replace(" ", "").lower()
    assert "[secret]end" in redacted
    assert "password" not in redacted and credential.lower() not in redacted
