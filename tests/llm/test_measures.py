"""Document measures, host rates, URL rules and chat digests against plain readings.

All texts, addresses and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from statistics import fmean, pvariance

import pytest

from tidewater.llm import chat_format, host_rules, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_and_host_verdicts(spark):
    rng = random.Random(3)
    rows = [(1000, "a", None), (1001, None, ""), (1002, None, " \n\t\n x\n x\nx\r\nx\n#*$%&|<> é漢")]
    for i in range(300):
        host = rng.choice("aaaabcd")
        words = rng.choices(["one", "two", "#3", "vier", "5%", "é", "<b>"], k=rng.randint(0, 30 if host in "cd" else 80))
        text = "".join(w + rng.choice(" \n \t") for w in words)
        rows.append((i, host, text + "\n" + text if rng.random() < 0.2 else text))
    got = host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()
    expected, hosts = {}, defaultdict(list)
    for i, host, text in rows:
        found = _measures(text or "")
        failed = found[0] < 20 or 100 * found[4] > 30 * found[0]
        expected[i] = (*found, failed)
        hosts[host].append(failed)
    rates = [fmean(f) for f in hosts.values()]
    mean, size = fmean(rates), len(rows) / len(hosts)
    weight = min(max(mean * (1 - mean) / pvariance(rates) - 1, 1.0), size)
    assert len(got) == len(rows) and len({r.kept for r in got if not r.base_failed}) == 2
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected[r.doc_id]
        rate = (sum(hosts[r.source]) + mean * weight) / (len(hosts[r.source]) + weight)
        assert r.host_rate == pytest.approx(rate)
        assert r.kept == (not r.base_failed and rate <= 0.6)


def test_longest_fitting_rule_decides(spark):
    rng = random.Random(4)
    urls = [None, "", "no scheme/es/1", "http://", "x://EXAMPLE.org?/es/", "a://b://example.org/es/"]
    for _ in range(400):
        host = rng.choice(["", "www.", "a.b.", "not"]) + rng.choice(["example.org", "Example.ORG", "site.com", "com", "org", "x.net"])
        urls.append("https://" + host + rng.choice(["", "/", "/es/", "/en/1", "/en/12?q=/es/", "/fr/x", "/de/#a", "/DE/", "?/de/"]))
    got = url_rules.judge_urls(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)],
                                                     "page_id int, url string, html string")).collect()
    assert len(got) == len(urls) and {r.verdict for r in got} == {"allow", "block"}
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [u for u in url_rules.RULES if f".{host}".endswith(f".{u.host}") and path.startswith(u.path)]
        best = max(fits, key=lambda u: len(u.host + u.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.host + best.path)
        assert best is None or r.verdict == best.verdict


def test_digests_of_formatted_chats(spark):
    rng = random.Random(6)
    parts = ["<|im_end|>", "<|im_start|>", "<|im_next|>", "assistant", "\n", "\\", "é😀", " ok", "<|", "|>", "&lt;", "\x00"]
    chats = {c: [(rng.choice(["user", "assistant", "assistant", "system"]),
                  None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(0, 6))))
                 for _ in range(rng.randint(1, 7))] for c in range(120)}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    length = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    got = chat_format.describe_formatted(formatted).collect()
    assert len(got) == len(chats)
    for r in got:
        turns = [(role, text or "") for role, text in chats[r.conv_id]]
        learned = "".join(text for role, text in turns if role == "assistant")
        written = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(written.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == length[r.conv_id]
