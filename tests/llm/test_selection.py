"""URL filter, importance resampling and conversation repair against brute force. All inputs are made up for the tests."""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from mercato.llm import conversations, importance, line_dedup, near_dedup, queries, url_filter

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Importance resampling

def features(text, low, high):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return words, [" ".join(words[i:i + n]) for n in range(low, high + 1) for i in range(len(words) - n + 1)]


def expected_ranks(docs, target, grams, min_words=20, percent=10, buckets=10_000, seed=2024):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t, *grams)[1])
    t = Counter(bucket(f) for text in target for f in features(text, *grams)[1])
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    rows = []
    for i, text in docs:
        words, found = features(text, *grams)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))),
                     len(words) >= min_words))
    fit = sorted((-r[3], r[0]) for r in rows if r[4])
    ranks = {i: n + 1 for n, (_, i) in enumerate(fit[:percent * len(fit) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = "River mills_and stone é日本 x1 2nd bridge's the THE of-and ß".split()
    texts = [None, "", " \n\0", "one", "x" * 100_000, "word " * 50_000]
    return [*texts, *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)), texts[-1]]


@pytest.mark.parametrize("grams", [(1, 1), (1, 3), (2, 2)])
def test_importance_ranks(spark, texts, grams, monkeypatch):
    monkeypatch.setattr(importance, "STEP_BYTES", 2_000)
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    target = ["the river of stone", None, "bridge bridge THE"]
    got = importance.importance_ranks(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, at string, rank int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), grams=grams)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected_ranks(docs, target, grams)


def test_importance_of_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    none = docs.where("false")
    assert importance.importance_ranks(none, docs).count() == 0
    assert [r.rank for r in importance.importance_ranks(docs, none).collect()] == [None] * 3
    everything = importance.importance_ranks(docs, docs, percent=100, min_words=1)
    assert sorted(r.rank for r in everything.collect()) == [1, 2, 3]
    assert importance.resample(docs, docs, percent=100, min_words=2).count() == 2


def test_importance_sample_of_a_folder(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    got = sorted(map(tuple, queries.importance_sample(spark, odd_dir).collect()), key=lambda r: (r[0], r[1]))
    want = expected_ranks([tuple(d) for d in docs], target, (1, 1))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert sorted(r[4] for r in got if r[4]) == sorted(r[4] for r in want if r[4])


# URL filter

def expected_rule(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")
    fits = [r for _, r in rules if ("." + host).endswith("." + r.partition("/")[0])
            and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_rules_fit_hosts_and_paths(spark):
    urls = [None, "", "example.org/es/", "http://", "http://example.org", "HTTP://Www.Example.ORG/es/1?x=/en/",
            "https://example.org/en/12#a", "https://example.org/en/2", "http://badexample.org/es/1", "http://org/", "x://com/de/",
            "ftp://a.com?/de/", "http://É.com/fr/é", "a://b://c.org/", "http://a.net/\n/x", "http://a.com/de/" + "x" * 50_000]
    rows = spark.createDataFrame([(i, u, "mine", 5) for i, u in enumerate(urls * 2)], "page_id int, url string, rule string, _slot int")
    model = url_filter.fit(rows.selectExpr("url", "page_id % 2 label"))
    got = {r.page_id: r for r in url_filter.judge_urls(rows, queries.URL_RULES, model).collect()}
    assert len(got) == len(urls) * 2
    verdicts = {rule: verdict for verdict, rule in queries.URL_RULES}
    for i, url in enumerate(urls * 2):
        host, path, rule = expected_rule(url, queries.URL_RULES)
        assert (got[i].host, got[i].path, got[i].rule, got[i]._slot) == (host, path, rule, 5)
        assert got[i].verdict == verdicts[rule] if rule else got[i].verdict in ("allow", "block")


def test_model_learns_the_form_of_urls(spark):
    rng = random.Random(8)
    name = lambda n, letters: "".join(rng.choices(letters, k=n))

    def url(bad):  # made up: blocked ones are long, full of digits and parameters, or on one host
        if bad and rng.random() < .3:
            return f"http://{name(4, 'abcde')}.pills.example/{name(4, 'abcdef')}"
        if bad:
            return f"http://{name(8, 'abcde')}.example/{name(20, 'abc0123456789')}?" + "&".join(
                f"{name(2, 'abc')}={name(6, '0123456789')}" for _ in range(rng.randrange(2, 5)))
        return f"http://{name(8, 'abcde')}.example/{name(5, 'abcde')}/{name(9, 'abcdefgh')}"

    rows = [(url(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    seen, unseen = rows[:600], rows[600:]
    model = url_filter.fit(spark.createDataFrame([*seen, ("http://c.example/", None)], "url string, label int"))
    judged = url_filter.judge_urls(spark.createDataFrame(unseen, "url string, label int"), [], model).collect()
    assert sum((r.verdict == "block") == (r.label == 1) for r in judged) >= 0.97 * len(unseen)
    assert {r.rule for r in judged} == {None}


def test_urls_without_labels(spark):
    none = spark.createDataFrame([], "url string, label int")
    rows = spark.createDataFrame([("http://a.org/",), (None,)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(rows, [], url_filter.fit(none)).collect()] == ["allow"] * 2
    only_blocked = url_filter.fit(rows.selectExpr("url", "1 label"))
    assert [r.verdict for r in url_filter.judge_urls(rows, [("allow", "org/")], only_blocked).collect()] == ["allow", "block"]


# Conversation repair

def cheapest(turns):
    """Cost and initials of the cheapest repair, by trying all edits in order of cost and initials."""
    seen, heap = set(), [(0, "", 0, "")]
    faults = []
    for i, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in turns[:i]
                      else "truncated" if words[-1] not in ".!?" else "")
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if (i, roles, edits) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((i, roles, edits))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return Counter(faults), cost, edits
        if cost > 3 * len(turns):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", i, roles + role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                more = cost + (faults[i] == "truncated")
                if turns[i][0]:
                    heapq.heappush(heap, (more, edits + "K", i + 1, roles + turns[i][0][0]))
                for role in "ua":
                    heapq.heappush(heap, (more + 2, edits + "R", i + 1, roles + role))


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(11)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "And then", "  ", "", None, "Why?\n", "日本。", "Right. "]
    return {c: sorted(((rng.choice([None, t, t, t + c % 3]), rng.choice(roles), rng.choice(texts))
                       for t in range(rng.randrange(1, 7))),
                      key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or ""), (r[2] or ""))) for c in range(250)}


def table(spark, talks):
    rows = [(c, *turn, "x") for c, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def test_cheapest_repairs(spark, talks):
    turns = table(spark, talks)
    audits = conversations.audit_conversations(turns)
    got = {r.conv_id: r for r in audits.collect()}
    left = defaultdict(list)
    for r in sorted(conversations.repair_conversations(turns, audits).collect(), key=lambda r: (r.conv_id, r.position)):
        left[r.conv_id].append(f"{r.role}:{r.text}")
    assert len(got) == len(talks)
    for c, rows in talks.items():
        said = [(role or "", text or "") for _, role, text in rows]
        faults, cost, edits = cheapest(said)
        numbers = {t for t, _, _ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        assert tuple(got[c])[1:8] == (gaps, faults["blank"], faults["duplicate"], faults["truncated"],
                                      sum(p not in ("su", "ua", "au") for p in pairs), cost, edits), said
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in left[c]))
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(left[c]).encode()).hexdigest()


def test_long_conversations(spark):
    turns = [(1, t, "user" if t % 5 else "assistant", f"{t // 2}.") for t in range(20_000)]
    row = conversations.audit_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert len(row.audit) >= 20_000 and row.gaps == 0
    assert conversations.audit_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_lists_of_edits_compare_like_text(monkeypatch):
    monkeypatch.setattr(conversations, "HASH_PRIME", 7)  # so that hashes collide
    rng = random.Random(2)
    lists = [conversations.Edits()]
    for _ in range(300):
        lists.append(conversations.Edits(rng.choice(lists), rng.choice("DIKR")))
    for a in rng.sample(lists, 80):
        for b in lists:
            assert (a < b) == (str(a) < str(b))


# Repeated lines

def line_groups(lines, percent=80):
    """Groups of lines by comparing all pairs."""
    sets = [{f"\n{line}\n"[i:i + 5] for i in range(max(1, len(line) - 2))} for line in lines]
    group = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(6)
    lines = []
    for i in range(120):
        line = "".join(rng.choices("abcdefg hijk é日", k=rng.randrange(20, 200))).strip()
        near = list(line)
        for _ in range(rng.randrange(1, 4)):
            near[rng.randrange(len(near))] = "x"
        lines += [line, "".join(near).strip(), line + rng.choice(["", "!", " and some more"])]
    lines += ["a", "b", "ab", "abc", "abcd", "abce", "a"]
    got = line_dedup.repeated_lines(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string"))
    group = line_groups(lines)
    first = {g: i for i, g in reversed(list(enumerate(group)))}
    assert {r.doc_id for r in got.collect() if r.dropped} == {i for i, g in enumerate(group) if first[g] != i}


def test_one_changed_character_in_lines_of_fifty(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choices("abcdefghij klmnop", k=50)).replace(" ", "q", 1) for _ in range(400)]
    at = [rng.randrange(50) for _ in lines]
    rows = [(i, t.strip()) for i, t in enumerate(lines)] + [(1000 + i, f"{t[:k]}z{t[k + 1:]}") for i, (t, k) in enumerate(zip(lines, at))]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(bool(r.dropped) for r in got.collect() if r.doc_id >= 1000) >= 396


def test_long_texts_are_hashed_in_parts(monkeypatch):
    rng = random.Random(4)
    texts = [" \n".join(rng.choices(["a", "Bread", "é", "x" * 90], k=300)), "", "one", "y" * 500, " " * 400, "z " * 200]
    whole = [s.tolist() for s in near_dedup.shingles(texts)]
    monkeypatch.setattr(near_dedup, "BYTES_A_STEP", 64)
    assert [s.tolist() for s in near_dedup.shingles(texts)] == whole
