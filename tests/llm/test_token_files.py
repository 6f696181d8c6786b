"""Token counts of flat files against a plain split."""

import random
import struct

import pytest

from seamline.llm.token_files import count_tokens


def test_same_as_a_plain_split(spark, tmp_path):
    rng = random.Random(2)
    want = []
    for n, size in enumerate([0, 1, 7, 60, 200, 333]):
        ids = [rng.choice([9, 9, 5, 3, 1]) if n % 2 else rng.choice([0] * 3 + [7] * 40) for _ in range(size)]
        stop = 9 if n % 2 else 0
        ids = [7 if x == 0 and stop == 9 else 0 if x == stop else x or 1 for x in ids]
        (tmp_path / f"part-{n}").write_bytes(struct.pack(f"<{size}H", *ids))
        document, start = 0, 0
        for at, x in enumerate([*ids, 0]):
            if x == 0 and (at < size or at > start):
                want.append((n, document, start, at - start))
                document, start = document + 1, at + 1
    for block in (1 << 20, 7, 1):
        got = count_tokens(spark, str(tmp_path), separator=0, block=block).collect()
        assert sorted((int(r["file"][-1]), *r[1:]) for r in got) == sorted(want)


def test_broken_ids_are_refused(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"123")
    with pytest.raises(Exception, match="whole number of ids"):
        count_tokens(spark, str(tmp_path), separator=0).collect()


@pytest.mark.parametrize("store", ["local", "viewfs"])
def test_files_over_the_size_that_spark_loads_and_stores_of_its_own(spark, tmp_path, store):
    (tmp_path / "a b%20c").write_bytes(struct.pack("<6H", 5, 0, 5, 5, 5, 0))
    path = str(tmp_path)
    settings = {"spark.sql.sources.binaryFile.maxLength": "11"}
    if store != "local":
        # Such files are still loaded whole.
        path, settings = "viewfs://tokens/data", {"fs.viewfs.mounttable.tokens.link./data": f"file://{tmp_path}"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = count_tokens(spark, path, separator=0, block=2).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sorted(tuple(r[1:]) for r in got) == [(0, 0, 1), (1, 2, 3)]
