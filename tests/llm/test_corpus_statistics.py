"""Importance draws, Merkle manifests and language identification against plain readings.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import importance, language, manifest
from tidewater.llm.numbering import number_rows

DOCS = "doc_id long, text string, lang string, source string, n_chars long, total long, position string, node string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SPANISH = "la casa de los niños está cerca del río y la mañana es muy larga para todos ellos".split()
GERMAN = "das haus der kinder liegt nahe am fluss und der morgen ist für sie alle sehr lang".split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", " \n", "12 34!", "Éa éA Ω_b\tc-d", "x" * 3_000, "漢字 かな"]
    texts += [" ".join(rng.choices(SPANISH, k=rng.randint(15, 60))) + "\nfin" for _ in range(60)]
    texts += [" ".join(rng.choices(GERMAN, k=rng.randint(15, 60))).upper() for _ in range(60)]
    made = [(i, t, None if i % 17 == 0 else "es" if i < 67 else "de", f"s{i % 4}" if i % 4 else None, len(t or ""), 5, "a", "b")
            for i, t in enumerate(texts)]
    return made + [made[10], made[10], (None, "a b", None, "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def runs_of(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("rule", [importance.Draw(), importance.Draw(longest_run=3, buckets=50, min_words=2, percent=35)])
def test_draw_equals_plain_reading(spark, docs, rows, rule):
    wanted = ["la mañana es muy larga", None, "El río"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")

    def buckets(texts):
        return Counter(zlib.crc32(r.encode()) % rule.buckets for t in texts for r in runs_of(t, rule.longest_run)[1])

    s, t = buckets([r[1] for r in rows]), buckets(wanted)
    size, aim = s.total() + rule.buckets, t.total() + rule.buckets
    scored, fit = [], []
    for i, text, *_ in rows:
        words, found = runs_of(text, rule.longest_run)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim)))
                     for b in (zlib.crc32(r.encode()) % rule.buckets for r in found))
        h = int(hashlib.sha256(f"{rule.seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((i, len(words), len(found), weight, score))
        if len(words) >= rule.min_words:
            fit.append((score, i))
    drawn = sorted((x for x in fit if x[0] is not None), key=lambda x: (-x[0], x[1]))[:len(fit) * rule.percent // 100]
    got = importance.rank_documents(docs, target, rule).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(scored)
    assert [(r.score, r.doc_id) for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))
    assert importance.resample(docs, target, rule).columns == docs.columns


def test_numbers_follow_the_order_in_each_group(spark):
    made = [(random.Random(i).choice("ab") if i % 3 else None, i % 50) for i in range(500)]
    got = number_rows(spark.createDataFrame(made, "g string, v long").repartition(7), ["-v"], ["g"]).collect()
    for group in (None, "a", "b"):
        mine = sorted((r for r in got if r.g == group), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(mine[0].total))
        assert [r.v for r in mine] == sorted((v for g, v in made if g == group), reverse=True)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and, per leaf, its siblings from below."""
    above, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [manifest.BLOCK_LEVELS, 1, 0])
def test_manifest_equals_plain_tree(docs, rows, levels):
    by_source = defaultdict(list)
    for i, text, lang, source, n_chars, *_ in rows:
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)]
        by_source[source].append((-1 if i is None else i, digest(*values)))
    names = sorted(by_source, key=lambda s: (s is not None, s or ""))
    trees = {s: tree([leaf for _, leaf in sorted(by_source[s])]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    wanted = Counter()
    for s, top in zip(names, tops, strict=True):
        for (i, leaf), proof in zip(sorted(by_source[s]), trees[s][1], strict=True):
            wanted[i, s, leaf, trees[s][0], root, digest(*proof, *top)] += 1
    built = manifest.build_manifest(docs, COLUMNS, levels)
    got = built.select("*", manifest.proof_digest(F.col("proof")).alias("p"),
                       manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("f")).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.source, r.leaf, r.subroot, r.root, r.p) for r in got) == wanted
    assert {r.f for r in got} == {root}


def test_verification_names_changed_and_lost_rows(docs):
    built = manifest.build_manifest(docs, COLUMNS)
    now = docs.filter("doc_id is null or doc_id != 20").withColumn("text", F.replace("text", F.lit("\nfin"), F.lit("")))
    found = manifest.verify_documents(now, built, COLUMNS).collect()
    assert len(found) == docs.count()
    assert {r.doc_id for r in found if not r.verified} == set(range(7, 67))
    assert {r.doc_id for r in found if r.folded_root is None} == {20}


def test_languages_are_told_apart(docs, rows):
    model = language.train_languages(docs.filter("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == ("es" if i < 67 else "de") for i in range(7, 127))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in range(4))
    assert all(got[i].lang_pred != "und" for i in (4, 5, 6)) and all(0 <= r.score <= 1 for r in got.values())


def test_runs_stay_within_words_and_texts():
    keys, owner = language.hashed_runs(["ab c", "", "1", "c"])
    # a b c, _a ab b_ _c c_, _ab ab_ _c_ and once more c _c c_ _c_
    assert Counter(owner.tolist()) == {0: 11, 3: 4}
    assert set(keys[owner == 3]) < set(keys[owner == 0])


def test_held_out_languages(spark, sf1):
    found = language.identify_corpus(spark, sf1).filter("held_out")
    known = spark.read.parquet(f"{sf1}/documents.parquet").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_empty_tables(spark, docs):
    none, target = docs.limit(0), docs.select("text").limit(0)
    assert not importance.rank_documents(none, target).count() and importance.rank_documents(docs, target).count()
    assert not manifest.build_manifest(none, COLUMNS).count()
    model = language.train_languages(none)
    assert {r.lang_pred for r in language.identify_languages(docs, model).collect()} == {"und"}
