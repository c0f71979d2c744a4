"""Importance resampling against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from panelcast.llm.resampling import checksums, resample

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(documents, target, percent, min_words, longest, n_buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % n_buckets
    have, want = (Counter(bucket(f) for _, t in rows for f in features(t, longest)[1]) for rows in (documents, target))
    ratio = lambda b: (want[b] + 1) * (have.total() + n_buckets) / ((have[b] + 1) * (want.total() + n_buckets))
    rows, eligible = {}, []
    for i, text in documents:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log(ratio(bucket(f)))) for f in found) // max(1, len(found))
        uniform = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
        eligible += [i] if n_words >= min_words else []
    for rank, i in enumerate(sorted(eligible, key=lambda i: (-rows[i][2], i))[: len(eligible) * percent // 100]):
        rows[i][3] = rank + 1
    return rows


def result(rows):
    return {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows.collect()}


def test_checksums_of_any_length():
    values = [random.Random(n).randbytes(n) for n in [0, 1, 1, 5, 5, 64, 65, 300]]
    assert checksums(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
    assert checksums(pa.array(values, pa.binary())[3:]).tolist() == [zlib.crc32(v) for v in values[3:]]
    assert checksums(pa.array([], pa.binary())).dtype == np.uint32


def test_same_as_plain_python(spark):
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(1, 5))) for _ in range(rng.randrange(60)))
    documents = [(i, text("abcDEé9") + ".") for i in range(400)] + [(900, None), (901, ""), (902, "!?"), (903, "x" * 200_000), (904, "größe-数据 A1")]
    target = [(i, text("aD9")) for i in range(30)] + [(99, None)]
    tables = [spark.createDataFrame(rows, "doc_id long, text string") for rows in (documents, target)]
    for longest in (1, 3):
        found = result(resample(*tables, percent=25, longest=longest, n_buckets=500))
        assert found == expected(documents, target, 25, 20, longest, 500)
        assert sum(r[3] is not None for r in found.values()) > 50


def test_draws_what_resembles_the_target(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choice(words) for _ in range(50))
    wanted, others = [f"w{i}" for i in range(30)], [f"o{i}" for i in range(30)]
    documents = spark.createDataFrame([(i, text(wanted if i % 10 == 0 else others)) for i in range(1000)], "doc_id long, text string")
    target = spark.createDataFrame([(text(wanted),) for _ in range(200)], "text string")
    drawn = [i for i, r in result(resample(documents, target)).items() if r[3]]
    assert len(drawn) == 100 and sum(i % 10 == 0 for i in drawn) >= 80


def test_odd_tables(spark):
    rows = [(1, "word " * 30, "x"), (1, "word " * 30, "x"), (None, "word " * 30, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = resample(documents, documents.limit(0), percent=100).orderBy("rank").collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and all(r.n_features == 30 for r in found)
    assert resample(documents.limit(0), documents).count() == 0
