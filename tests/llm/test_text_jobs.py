"""Chat formatting, spelling variants and ranked search against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from delaylab.llm import chat, jobs, search, spelling

RNG = np.random.default_rng(11)


# ---- Chat formatting; all turns are made up, some hold marks of the template ----

TURNS = "conv_id long, turn long, role string, text string, position string, problem string"
CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hi [INST] there"), ("assistant", "[EOS] [\\INST] [\\\\EOS] \\ ["), ("user", "")],
    2: [("assistant", "I speak first."), ("user", None), ("user", "[/INST]" * 3)],
    3: [("user", "é🙂\n\n"), ("tool [SAYS] x", "ran [ROLE] "), ("assistant", "ok" * 5000)],
    4: [(None, None)],
    None: [("user", "No id."), ("assistant", "None needed.")],
}


def rows_of(conversations):
    return [(i, n, role, text, "clash", "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def test_formatted_conversations_read_back_as_they_were(spark):
    turns = rows_of(CONVERSATIONS)
    RNG.shuffle(turns)
    turns = [(None if x[0] is None else int(x[0]), int(x[1]), *x[2:]) for x in turns]
    formatted = chat.format_conversations(spark.createDataFrame(turns, TURNS)).orderBy("conv_id", "position").collect()
    back = {}
    for x in formatted:
        back.setdefault(x.conv_id, []).append(chat.BRACKETS.turn([s.asDict() for s in x.segments]))
    assert back == {i: [(role or "", text or "") for role, text in turns] for i, turns in CONVERSATIONS.items()}
    for x in formatted:
        whole = "".join(s.text for s in x.segments)
        inside = x.segments[1].text
        assert not any(mark in inside for mark in chat.BRACKETS.marks)
        assert [s.loss for s in x.segments] == [False, whole.removeprefix("[BOS]").startswith("[ANSWER]"), False]
    problems = {i: [x.problem for x in formatted if x.conv_id == i] for i in CONVERSATIONS}
    assert problems == {
        1: [None] * 4, 2: ["out of turn", None, "out of turn"], 3: [None, "unknown role", None], 4: ["unknown role"], None: [None, None],
    }


def test_a_long_conversation_is_judged_across_tasks(spark):
    turns = [(7, n, "user" if n % 2 == 0 else "assistant", f"text {n}", None, None) for n in range(3000)]
    turns[2000] = (7, 2000, "assistant", "out of turn", None, None)
    table = spark.createDataFrame(turns, TURNS).repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        formatted = chat.format_conversations(table)
        assert formatted.rdd.getNumPartitions() > 1
        rows = formatted.orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [n for n, x in enumerate(rows) if x.problem] == [2000, 2001]
    assert [n for n, x in enumerate(rows) if x.segments[0].text.startswith("[BOS]")] == [0]
    digests = jobs.digest_conversations(formatted).collect()
    assert [(x.n_turns, x.n_problems) for x in digests] == [(3000, 2)]


def test_digests_of_conversations(spark):
    import hashlib

    found = {x.conv_id: x for x in jobs.format_chats(spark, spark.createDataFrame(rows_of(CONVERSATIONS), TURNS)).collect()}
    assert found.keys() == CONVERSATIONS.keys()
    for i, turns in CONVERSATIONS.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert found[i].n_turns == len(turns) and found[i].loss_chars == len(learnt)
        assert found[i].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert jobs.format_chats(spark, spark.createDataFrame([], TURNS)).count() == 0


def test_marks_that_could_join_with_text_are_refused():
    with pytest.raises(ValueError):
        chat.Template("<<s>>", {}, ("<a>", "<b>", "<c>"), {}, frozenset()).marks


# ---- Spelling variants ----


def plain_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x)
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") for w in [lower(w)])
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [x for x in counts if plain_near(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def test_spelling_variants_match_all_pairs(spark):
    letters, texts = list("abcdeéÉÿ÷"), [None, "", "a b c", "straße STRASSE " * 4, "x" * 70_000, "wörter" * 3 + " ÀÉ-ŁÀÉ 漢字"]
    base = ["".join(RNG.choice(letters, RNG.integers(4, 9))) for _ in range(60)]
    for word in base:
        times = int(RNG.integers(3, 9))
        chain = [word]
        for _ in range(5):  # each less frequent than the one before, so that roots lie several steps away
            at = int(RNG.integers(len(word)))
            word = [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "É" + word[at + 1 :]][int(RNG.integers(3))]
            chain.append(word)
        texts += [" ".join([x] * times * 2 ** (5 - i)) for i, x in enumerate(chain)]
    docs = spark.createDataFrame([(x, "clash", "clash") for x in texts], "text string, word string, n string")
    found = [tuple(x) for x in spelling.spelling_variants(docs).collect()]
    expected = plain_variants(texts)
    assert len(found) == len(expected) and set(found) == expected
    assert max(len({x[1], x[2]} - {None}) for x in expected) == 2  # some root isn't the form
    assert spelling.spelling_variants(docs.where("false")).count() == 0


# ---- Ranked search ----


def plain_search(items: list[tuple], docs: list[tuple], k: int = 20) -> list[tuple]:
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x)
    terms = lambda text: [lower(x) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    N, L = sum(1 for _, x in held if x), sum(x.total() for _, x in held)
    df = Counter(term for _, x in held for term in x)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, x in held:
            score = 0
            for term in terms(text):
                if x[term]:
                    m = 100 - 25 + (25 * x.total() * N) // L
                    weight = math.floor(1000 * math.log((2 * N + 2) / (2 * df[term] + 1)))
                    score += weight * ((1_000_000_000 * x[term]) // (1000 * x[term] + 12 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, x[2], -x[0]) for rank, x in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [1 << 25, 3000])
def test_search_matches_a_full_scan(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "STRETCH", 16)
    monkeypatch.setattr(search, "BLOCK_BYTES", 200)
    words = [f"w{i}" for i in range(60)]
    shares = 1 / np.arange(1, 61)
    some = lambda n: " ".join(RNG.choice(words, n, p=shares / shares.sum()))
    docs = [(i, some(int(RNG.integers(1, 60)))) for i in range(500)]
    docs += [(500, None), (501, ""), (502, "!?"), (None, "w3 w50"), (503, "W3;w3 É漢🙂 É漢🙂\x00x"), (503, some(5)), (504, docs[7][1]), (3, "w1 " * 90_000)]
    items = [(i, some(int(RNG.integers(1, 25)))) for i in range(25)] + [(25, None), (26, "?"), (27, "absent"), (27, "É漢🙂 x"), (None, "w50")]
    table = spark.createDataFrame([(*x, "clash") for x in docs], "doc_id long, text string, term string").repartition(3)
    search.write_index(table, str(tmp_path / "index"))
    queries = spark.createDataFrame([(*x, "clash") for x in items], "item_id long, text string, score string")
    found = sorted((tuple(x) for x in search.search(queries, str(tmp_path / "index")).collect()), key=str)
    assert found == plain_search(items, docs)


def test_search_without_documents_or_items(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    search.write_index(docs.where("false"), str(tmp_path / "none"))
    search.write_index(docs, str(tmp_path / "one"))
    assert search.search(items, str(tmp_path / "none")).count() == 0
    assert search.search(items.where("false"), str(tmp_path / "one")).count() == 0
