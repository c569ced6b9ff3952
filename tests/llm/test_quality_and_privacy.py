"""Quality models and rules, personal data, chat formatting and dated host lists."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from nestwise.llm import chat, pii, quality_model, quality_rules, url_filter
from tests.llm.helpers import ODD_TEXTS, prose, table

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def passes(kind, s):
        digits = re.sub("[^0-9]", "", s)
        if kind == "ip":
            return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15
    return sorted([(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])],
                  key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_rules_equal_plain_patterns():
    rng = random.Random(8)
    pieces = ["a", "b.", "@", "x-y", ".com", "1", "255", "256", ".", "+1", " ", "(", ") ", "-", "4111111111111111", "4111 1111 1111 1111", "_", "555 010 9999", "é"]
    for text in [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(20_000)]:
        assert pii.rule_spans(text) == plain_spans(text), text


def private_texts(rng, n):
    """Made-up contact data inside made-up prose."""
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    data = [lambda: f"{prose(rng, 1).strip('.').lower()}.{digits(2)}@mail{digits(1)}.example.com", lambda: f"+1 ({digits(3)}) 555-0{digits(3)}",
            lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))]
    return [f"{prose(rng, 30)} {rng.choice(data)()} {prose(rng, 30)}" for _ in range(n)]


def test_tagger_learns_held_out_spans(spark):
    rng = random.Random(2)
    docs = table(spark, private_texts(rng, 250))
    tagger = pii.fit_tagger(docs)
    right = truth = found = 0
    texts = private_texts(rng, 60)
    for text, spans in zip(texts, pii.tagged_spans(texts, tagger)):
        expected = pii.rule_spans(text)
        truth, found, right = truth + len(expected), found + len(spans), right + len(set(expected) & set(spans))
    assert right / truth > 0.8 and right / found > 0.8
    clean = [prose(rng, 400) for _ in range(20)]
    assert pii.all_spans(clean, tagger) == [[]] * 20

    odd = table(spark, ODD_TEXTS)
    for row in odd.select("text", pii.personal_data(odd, tagger).alias("found")).collect():
        own = [tuple(s) for s in row.found]
        assert set(plain_spans(row.text or "")) <= set(own)
    masked = pii.mask_documents(docs, tagger)
    assert masked.columns == docs.columns and not [r for r in masked.collect() if plain_spans(r.text)]
    assert pii.fit_tagger(docs.limit(0)) is None and pii.mask_documents(odd, None).count() == len(ODD_TEXTS)


def test_gradients_match_differences():
    tagger = pii.Tagger(hidden=3)
    import numpy as np
    rng = np.random.default_rng(1)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    codes, tags = rng.integers(1, 20, (2, 6)), rng.integers(0, pii.TAGS, (2, 6))
    _, slope = tagger.gradients(codes, tags)
    for name, place in [("in_", (0, codes[0, 2], 4)), ("rec", (1, 1, 5)), ("out", (2, 1)), ("bias", (2,)), ("step", (1, 2))]:
        value = tagger.w[name][place]
        tagger.w[name][place] = value + 1e-2
        up = tagger.gradients(codes, tags)[0]
        tagger.w[name][place] = value - 1e-2
        down = tagger.gradients(codes, tags)[0]
        tagger.w[name][place] = value
        assert abs((up - down) / 2e-2 - slope[name][place]) < 2e-3


def test_neighbour_votes_tell_prose_from_junk(spark):
    rng = random.Random(3)
    junk = lambda: " ".join(w + rng.choice(["###", "%%%", "&&&"]) for w in prose(rng, 60).split())
    texts = [prose(rng, 60) if n % 2 else junk() for n in range(240)]
    docs = table(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(n, n % 2) for n in range(120)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.fit_votes(docs, labels, per_label=50)
    assert len(model.labels) == 100
    scored = docs.select("doc_id", quality_model.quality_score(docs, model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored) and len(scored) == len(texts) + len(ODD_TEXTS)
    assert sum((r.s >= 0.5) == (r.doc_id % 2 == 1) for r in scored if 120 <= r.doc_id < 240) >= 118
    assert quality_model.fit_votes(docs, labels.limit(0)) is None
    assert docs.select(quality_model.quality_score(docs, None)).first()[0] == 0.5


def test_a_repeated_labelled_id_counts_once(spark):
    rng = random.Random(4)
    docs = table(spark, [prose(rng, 30) for _ in range(20)])
    again = docs.where("doc_id = 3").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
    again = again.withColumn("text", F.concat("text", F.col("copy").cast("string"))).drop("copy")
    labels = spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, quality int")
    first, second = (quality_model.fit_votes(d, labels, per_label=10) for d in (docs.unionAll(again), again.repartition(7).unionAll(docs)))
    assert len(first.labels) == 20 and (first.vectors == second.vectors).all()


def test_repeated_words_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.choice("ab" if rng.random() < .5 else "abcdefgh") for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_rules_follow_the_corpus(spark):
    rng = random.Random(7)
    texts = [prose(rng, 80) for _ in range(300)] + [" ".join(w + "##" for w in prose(rng, 80).split())] + ODD_TEXTS
    found = {r.doc_id: r for r in quality_rules.judge(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert all(found[n].kept for n in range(300)) and not found[300].kept and not found[300].base_failed
    assert all(found[n].base_failed and not found[n].kept for n in range(301, len(texts)))
    assert found[0].word_chars == sum(map(len, texts[0].split())) and found[0].n_dup_lines == 0
    assert quality_rules.judge(table(spark, texts).limit(0)).collect() == []


def test_limits_follow_the_spread_of_each_source(spark):
    rng = random.Random(11)
    marked = lambda share: " ".join(w + "#" * (rng.random() < share) for w in prose(rng, 60).split())
    texts = [marked(rng.random() * 0.5 if n % 2 else 0) for n in range(600)]  # only the second source uses symbols
    texts += [" ".join(w + "#" * (k % 4 == 0) for k, w in enumerate(prose(rng, 60).split())) for _ in range(4)]
    found = {r.doc_id: r for r in quality_rules.judge(table(spark, texts)).collect()}
    assert 0.02 < found[602].symbol_share < 0.1 and not found[602].kept and not found[602].base_failed
    assert found[601].kept and found[603].kept


def test_chats_come_back_whole(spark):
    """The turns are made up; some imitate the marks of the format."""
    rows = [(c, t, role, text) for c in range(40) for t, (role, text) in enumerate(
        [("user", ODD_TEXTS[c % len(ODD_TEXTS)]), ("assistant", r"\### Assistant: </turn> ok"), (None, "<turn user>\n\\"), ("assistant", "é" * c)])]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string").withColumn("part", F.lit("x"))
    for size in (1, 8 << 20):
        found = {}
        for r in chat.format_chats(turns, part_bytes=size).orderBy("conv_id", "part").collect():
            own = found.setdefault(r.conv_id, ([], []))
            own[0].extend(chat.parse_chat(r.text))
            own[1].extend(chat.unescape(r.text[s.start:s.end]) for s in r.loss)
        for c in range(40):
            expected = [(role or "", text or "") for i, _, role, text in rows if i == c]
            assert found[c] == (expected[:1] * (c == 0) + expected, [text for role, text in expected if role == "assistant"])
    digests = chat.conversation_digests(turns).collect()
    assert len(digests) == 40 and sum(r.n_turns for r in digests) == 161
    assert chat.conversation_digests(turns.limit(0)).collect() == []


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.example", day(0), "block"), ("bad.example", day(100), "allow"), ("bad.example", day(200), "block"),
               ("ok.bad.example", day(10), "allow"), ("bad.example", day(200), "allow"), (None, day(0), "block"), ("x.example", None, "block")]
    hosts = ["bad.example", "www.BAD.example.", "ok.bad.example", "a.ok.bad.example:80", "fine.example", "notbad.example"]
    rows = [(f"http://{h}/p?q=http://bad.example/", day(n)) for h in hosts for n in (-1, 0, 5, 50, 100, 150, 200, 900)] + [(None, day(5)), ("bad.example", day(5)), ("http://bad.example", None)]
    captures = spark.createDataFrame(rows + rows[:2], "url string, fetched_at timestamp").withColumn("blocked", F.lit("mine"))
    listed = spark.createDataFrame(entries, "host string, listed_at timestamp, action string")

    def blocked(url, at):
        host = re.match(r"http://([^/:]+)", url or "")
        if not host or not at:
            return False
        parts = host[1].lower().rstrip(".").split(".")
        for n in range(len(parts)):
            own = [(t, a) for h, t, a in entries if h == ".".join(parts[n:]) and t and t <= at]
            if own:
                return max(own)[1] == "block"
        return False
    found = url_filter.judge_captures(captures, listed, period=7).collect()
    assert len(found) == len(rows) + 2
    assert all(r.blocked_1 == blocked(r.url, r.fetched_at) and r.blocked == "mine" for r in found)
    assert not any(r.blocked_1 for r in url_filter.judge_captures(captures, listed.limit(0)).collect())
    assert url_filter.judge_captures(captures.limit(0), listed).collect() == []


def test_a_conversation_longer_than_a_part_goes_on_in_numbered_parts(spark):
    # made-up turns; each is larger than a block, so the single conversation is written in parts
    bodies = [f"{n} < " + "ä" * (150 << 10) for n in range(6)]
    turns = spark.createDataFrame([(1, n, "assistant", body) for n, body in enumerate(bodies)], "conv_id long, turn int, role string, text string")
    with_small_batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        parts = chat.format_chats(turns, part_bytes=300 << 10).orderBy("part").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", with_small_batches)
    assert len(parts) > 1 and [r.part for r in parts] == list(range(len(parts)))
    assert [body for r in parts for _, body in chat.parse_chat(r.text)] == bodies
