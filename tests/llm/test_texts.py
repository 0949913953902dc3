"""Operators on texts against brute-force answers.  All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from feedmatch.llm import ngram_join, packing
from feedmatch.llm.contamination import find_contamination
from feedmatch.llm.lines import deduplicate_lines
from feedmatch.llm.ngram_join import near_duplicates, parities
from feedmatch.llm.packing import pack_documents

DOCS = "doc_id long, text string, lang string, root string"


def prose(dice: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{dice.randrange(words)}" for _ in range(n))


def edited(dice: random.Random, text: str, share: float) -> str:
    return " ".join(x if dice.random() > share else f"new{dice.randrange(99)}" for x in text.split(" "))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    dice = random.Random(1)
    base = [prose(dice, n) for n in (3, 6, 9, 14, 20, 40, 90, 200, 700)]
    copies = [edited(dice, x, share) for x in base for share in (0, 0.01, 0.03, 0.05) for _ in range(2)]
    return base + copies + [None, None, "", "", " \n\t", "one", "One", "a b", "A b", base[4].upper(), "same " * 500, "same " * 300]


def frame(spark, texts):
    return spark.createDataFrame([(k, x, None, "clash") for k, x in enumerate(texts)], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark, texts):
    sets = [shingles(x) for x in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(frame(spark, texts)).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def test_contamination_covers_every_window_of_an_item(spark, texts):
    dice = random.Random(2)
    items = [prose(dice, n) for n in (1, 2, 5, 10, 30)] + [None, "", "!?", "a B"]
    whole = items[4].split(" ")
    docs = [*texts, f"x {items[3]} y {items[4]}", " ".join(whole[:15]), " ".join(whole[3:12]), items[4].upper().replace(" ", ", ")]
    expected = {}
    for k, text in enumerate(docs):
        words, hit, ids = words_of(text), set(), set()
        for item, passage in enumerate(items):
            own = words_of(passage)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        ids.add(item)
        expected[k] = len(words), len(hit), sorted(ids)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contamination(frame(spark, docs), benchmark).collect()
    assert {x.doc_id: (x.n_words, x.n_hit, sorted(x.item_ids)) for x in found} == expected


def test_later_copies_of_long_runs_go_and_the_rest_stays(spark):
    dice = random.Random(3)
    a, b, c, d = (prose(dice, 15) for _ in range(4))
    docs = [f"{a}\n{b}\nend", f"start\n{a}\n{b}", f"{a}\n{c}", f"{d}\n{d}\n{d}", f"{a}\n{b}\nend", None, "", "short\nshort"]
    found = {x.doc_id: (x.text, x.n_removed) for x in deduplicate_lines(frame(spark, docs), 25).collect()}
    # A run needs 25 words: two lines of 15.  In the fourth text the last two lines repeat the first two.
    assert found == {0: (docs[0], 0), 1: ("start", 2), 2: (docs[2], 0), 3: (d, 2), 4: ("", 3), 5: (None, 0), 6: ("", 0), 7: ("short\nshort", 0)}


def test_packing_keeps_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [*texts, "It's an ÉTUDE… cafés!! 123 456", "x" * 3000, "a\x1cb \x85 c.", "<|endoftext|>, end."]
    expected = {}
    for k, text in enumerate(docs):
        ids = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + 256])
            expected[k, piece] = at, len(part) // 4, zlib.crc32(part)
    rows = pack_documents(frame(spark, docs), file, 256).collect()
    assert {(x.doc_id, x.piece): (x.start, x.length, x.ids_crc32) for x in rows} == expected
    filled = {}
    for row in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.2 * sum(filled.values()) / 256 + 1


def test_encoder_goes_on_remembering_words_when_its_memory_is_full(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CACHED", 4)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, "rb") as tokenizer:
        encode = packing.Encoder(tokenizer.read())
    whole = Tokenizer.from_file(file)
    for text in ("one two three four five six", "six İzmir ǅ ʰa Ⅷ x² ﬁn", "Cafe\u0301, naïve *** six's", "six seven 八 ß", "six seven"):
        (ids,) = encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert {b"six", b"seven"} <= encode.known.keys() and b"one" not in encode.known


def test_empty_tables_give_empty_results(spark):
    docs, items = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (near_duplicates(docs), find_contamination(docs, items), deduplicate_lines(docs), pack_documents(docs, file, 256)):
        assert found.count() == 0


def test_parity_bits_never_tell_more_differences_than_there_are():
    dice = np.random.default_rng(3)
    for size, shared in ((1, 0), (5, 4), (80, 60), (80, 80), (3000, 2500)):
        both = dice.choice(1 << 32, 2 * size - shared, replace=False).astype(np.uint32)
        bits = [np.unpackbits(parities(x).view(np.uint8)) for x in (both[:size], both[size - shared :])]
        assert (bits[0] != bits[1]).sum() <= 2 * (size - shared)


def test_many_edits_of_one_text_keep_their_links(spark):
    dice = random.Random(4)
    base = prose(dice, 90)
    variants = [edited(dice, base, 0.06) for _ in range(150)]
    sets = [shingles(x) for x in variants]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    assert len(set(group)) > 20
    assert {x.doc_id: x.component_id for x in near_duplicates(frame(spark, variants)).collect()} == dict(enumerate(group))


def test_a_large_group_of_edited_copies_costs_few_links(spark, monkeypatch):
    dice, made = random.Random(8), []
    linked = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda tried, *rest: made.append(found := linked(tried, *rest).checkpoint()) or found)
    text = prose(dice, 60, 5000)
    copies = [edited(dice, text, 0.02) for _ in range(1500)]
    sets = [shingles(x) for x in copies]
    group = list(range(len(copies)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    links = 0
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                links += 1
                low, high = sorted((top(a), top(b)))
                group[high] = low
    found = {x.doc_id: x.component_id for x in near_duplicates(frame(spark, copies)).collect()}
    assert found == {k: top(k) for k in range(len(copies))}
    assert sum(x.count() for x in made) < 12 * len(copies) < links / 5


def test_long_blank_runs_between_repeated_lines(spark):
    line = lambda k: " ".join(f"w{k}x{j}" for j in range(30))
    blank = "\n" * 100_000
    copied = f"{line(1)}{blank}{line(2)}\nshort\n{line(3)}"
    found = {x.doc_id: x for x in deduplicate_lines(frame(spark, [copied, copied + " ", f"own{blank}{copied}{blank}own"])).collect()}
    assert found[0].text == copied and found[0].n_removed == 0
    assert found[1].text.split() == line(3).split()  # its last line differs by a space
    assert found[2].text.split() == ["own", "own"]


def test_lines_kept_are_those_outside_later_copies(spark):
    """Against all stretches of lines, each looked up among the earlier ones."""
    dice = random.Random(12)
    lines = [prose(dice, n) for n in (0, 3, 8, 13, 26)]
    texts = ["\n".join(dice.choices(lines, k=dice.choice([1, 4, 9, 30]))) for _ in range(40)]
    seen, expected = set(), []
    copies = [x.split("\n") for x in texts]
    for own in copies:
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                words = [len(x.split()) for x in own[a:b]]
                if sum(words) >= 25 and words[0] and words[-1] and (sum(words[1:]) < 25 or sum(words[:-1]) < 25):
                    if tuple(own[a:b]) in seen:
                        gone.update(range(a, b))
                    seen.add(tuple(own[a:b]))
        left = "\n".join(x for k, x in enumerate(own) if k not in gone)
        expected.append(left if left.split() else ("" if gone else left))
    assert {x.doc_id: x.text for x in deduplicate_lines(frame(spark, texts)).collect()} == dict(enumerate(expected))


def test_runs_of_one_word_lines_and_runs_repeated_in_a_row(spark):
    verse = "\n".join(f"v{k % 7}x{k}" for k in range(40))
    texts = [f"{verse}\nend", f"start\n{verse}\n\n", "\n".join([verse] * 3), verse.replace("v3x10\n", "v3x10\n\n"), None]
    rows = frame(spark, texts)
    found = {x.doc_id: x.text for x in deduplicate_lines(rows.union(rows)).distinct().collect()}
    # The blank line in the fourth text parts two runs, of which only the second has 25 words.
    assert found == {0: texts[0], 1: "start\n\n", 2: "", 3: "\n".join(verse.split("\n")[:11]) + "\n", 4: None}
