"""The corpus operators against plain Python versions, on small made-up texts with awkward rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardline.llm import near_copies
from wardline.llm.archives import read_records, write_archives
from wardline.llm.chat import rotate_perspectives
from wardline.llm.exact_copies import find_copies
from wardline.llm.mixing import mix_sources
from wardline.llm.near_copies import group_near_copies
from wardline.llm.packing import pack_documents, pack_histogram
from wardline.llm.quality import judge
from wardline.llm.repeated_lines import drop_repeated_lines
from wardline.llm.repeated_strings import drop_repeated_strings
from wardline.llm.url_filter import judge_urls

SCHEMA = "doc_id bigint, text string, source string, n_words int, document string"


def made_up_texts() -> list[tuple]:
    """Random words, copies, near copies, shared lines, a very long text, nulls and a repeated row."""
    rng = random.Random(5)
    vocabulary = ["the", "and", "of", "to"] + ["".join(rng.choices("abcdéß", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    notice = "All of this Notice is shared by very many of the pages here"
    texts = [prose(120) + "\n" + prose(30) for _ in range(12)]
    texts += [f"{prose(60)}\n  {notice if k % 2 else notice.upper()}\t" for k in range(7)]
    texts += [texts[0], texts[0], texts[1] + " ending", texts[2].replace("the ", "The ", 1), prose(9000)]
    texts += ["", None, " \n ", "two words", "one", "x " * 80]
    rows = [(k, text, f"s{k % 3}" if k % 5 else None, k, "clash") for k, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], "s1", 1, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id(documents, no_documents, rows):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    wanted = Counter((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t, *_ in rows)
    found = find_copies(documents, bucket_capacity=4)
    assert Counter(map(tuple, found.select("document.doc_id", "keep_id", "group_size", "kept").collect())) == wanted
    assert find_copies(no_documents).count() == 0


def test_shared_lines_stay_in_the_largest_document(documents, no_documents, rows):
    found = drop_repeated_lines(documents).select("document.doc_id", "document.text", "n_dropped").collect()
    assert sorted(r.doc_id for r in found if r.n_dropped) == [12, 13, 14, 15, 16, 17]
    texts = {r.doc_id: r.text for r in found}
    assert texts[18] == rows[18][1] and texts[12] == rows[12][1].split("\n")[0]
    assert len(found) == len(rows) and drop_repeated_lines(no_documents).count() == 0


def test_repeated_strings_match_brute_force(documents, no_documents, rows):
    data = [(i, (text or "").encode()) for i, text, *_ in rows]
    seen = Counter(text[at : at + 400] for _, text in data for at in range(len(text) - 399))
    wanted = Counter()
    for doc_id, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        wanted[doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    found = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_strings(documents).collect())
    assert found == wanted and sum(r[2] for r in wanted) > 0
    assert drop_repeated_strings(no_documents).count() == 0


def near_copies_by_brute_force(rows) -> Counter:
    """(doc_id, size of the set, component) where texts share 85 percent of their three-word shingles."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("T", "t"))
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if x and 100 * len(x & y) >= 85 * len(x | y)]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return Counter((rows[k][0], len(sets[k]), rows[root[k]][0]) for k in range(len(rows)))


def test_near_copies_match_brute_force(documents, no_documents, rows):
    found = group_near_copies(documents, 3, 85).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == near_copies_by_brute_force(rows)
    assert group_near_copies(no_documents).count() == 0


def test_near_copies_in_large_bands_do_not_depend_on_pivots(spark, monkeypatch):
    """Families of texts that drift apart: many share a band, but only neighbours are near copies."""
    monkeypatch.setattr(near_copies, "PIVOTS", 1)
    monkeypatch.setattr(near_copies, "BLOCK_CLASSES", 4)
    rng, rows = random.Random(8), []
    for _ in range(3):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for _ in range(16):
            rows.append((len(rows), " ".join(words)))
            for at in rng.sample(range(300), rng.choice([4, 7, 12])):
                words[at] = f"w{rng.randrange(10**6)}"
    wanted = near_copies_by_brute_force(rows)
    found = group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85)
    assert Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == wanted
    assert 3 < len({component for *_, component in wanted}) < len(rows)


def test_added_tokens_have_ids_of_their_own():
    import os

    from wardline.llm.tokens import token_bytes

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>b  c", "<|endoftext|", " <|endoftext|>\n", "x <|endoftext|>s s"):
        ids = np.frombuffer(token_bytes(text, folder), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(documents, no_documents, rows):
    import os

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(documents, folder, 512, with_ids=True).toPandas()
    for text in {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}.items():
        own = pieces[pieces.doc_id == text[0]].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text[1] or "", add_special_tokens=False).ids, 0]
        assert (own.ids_crc32 == own.ids.map(zlib.crc32)).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert ordered.offset.tolist() == [0, *ordered.length.cumsum()[:-1]] and ordered.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 512) + 2
    assert pack_documents(no_documents, folder).count() == 0


@pytest.mark.parametrize(
    "copies", [{700: 60, 674: 120}, {699: 50, 698: 50, 651: 50}, {700: 60, 673: 120}, {522: 30, 515: 30, 511: 30, 500: 30}]
)
def test_packing_combines_dominant_lengths(copies):
    histogram = np.bincount(list(copies), list(copies.values()), 2049).astype(np.int64)
    packed, placed = pack_histogram(histogram), Counter()
    for lengths, times in packed:
        assert sum(lengths) <= 2048 and times > 0
        placed.update({n: times * k for n, k in Counter(lengths).items()})
    assert placed == copies
    assert sum(times for _, times in packed) == min(copies.values())


def test_mixing_meets_every_target(documents, no_documents, rows):
    mixed = mix_sources(documents, F.length("text")).select("document.source", "size", "source_size", "target", "taken")
    found = mixed.toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    for _, source in found.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1 and source.source_size.iloc[0] == source["size"].sum()
    assert Counter(map(tuple, mixed.collect())) == Counter(found.itertuples(index=False, name=None))
    assert mix_sources(no_documents, F.length("text")).count() == 0


def test_quality_rules(documents, no_documents, rows):
    found = {r.doc_id: r for r in judge(documents).select("document.doc_id", "n_words", "n_repeat_words", "kept").collect()}
    assert found[0].kept and not found[27].kept
    assert (found[29].n_words, found[29].n_repeat_words, found[29].kept) == (80, 80, False)
    assert found[25].n_words == 0 and judge(no_documents).count() == 0


def test_url_rules(spark):
    urls = {
        "http://a.example.org/es/1": ("example.org/es/", "block"), "https://X.ORG/": ("org/", "allow"),
        "http://b.com/de/x?q": ("com/de/", "block"), "http://b.com/en": (None, "allow"), "http://x.org": (None, "allow"),
        "http://casino-win.net/": (None, "block"), "no host": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(urls)], "page_id int, url string, host string")
    found = judge_urls(pages).select("page.url", "rule", "verdict").collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls
    assert judge_urls(pages.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a/\r\nb", "x"), (2, None, "x"), (3, "u", long), (5, "v", long), (5, "w", None), (None, "z", long)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = read_records(write_archives(table, scratch), scratch).collect()
    digest = hashlib.sha256(long.encode()).hexdigest()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found) == Counter(
        [(1, "response", None, 1), (2, "response", None, 1), (3, "response", None, 450), (5, "revisit", 3, 450),
         (5, "response", None, 0), (None, "revisit", 3, 450)]
    )
    assert {r.payload_digest for r in found if r.payload_bytes == 450} == {digest}


def plain_dialogues(turns) -> Counter:
    """(conv_id, speaker, turn, text, trained part) of every turn from every view."""
    rows = {(c, c is None and (t, r, x), t, *((y or "").replace("<|", "< |") for y in (r or "unknown", x))) for c, t, r, x, *_ in turns}
    found = Counter()
    for conv_id, alone, turn, said_by, body in rows:
        for speaker in {r[3] for r in rows if r[:2] == (conv_id, alone)} - {"system"}:
            role = "assistant" if speaker == said_by else said_by if said_by == "system" else f"user {said_by}"
            trained = f"{body}<|end|>\n" if speaker == said_by else ""
            found[conv_id, speaker, turn, f"<|{role}|>\n{body}<|end|>\n", trained] += 1
    return found


def test_every_speaker_gets_the_whole_masked_dialogue(spark):
    # made-up turns: a short dialogue, one numbered by time with silent stretches, and odd rows
    turns = [(1, 2, "bo", "yes"), (1, 1, "al", "<|end|>?"), (1, 1, "al", "<|end|>?"), (1, 0, "system", "be kind")]
    turns += [(2, 1_700_000_000 + 977 * k, ("al", "bo", "cy")[k % 7 % 3], f"turn {k}") for k in range(900)]
    turns += [(2, 0, "system", "opening"), (2, None, "di", "sometime"), (2, None, "di", "later"), (2, 1_700_000_001, "system", "late")]
    turns += [(3, 1, "system", "alone"), (None, 0, None, None), (None, 0, "al", "hi"), (None, 0, "bo", "hi")]
    table = spark.createDataFrame([(*turn, "clash") for turn in turns], "conv_id int, turn int, role string, text string, speaker string")
    found = Counter()
    for row in rotate_perspectives(table).collect():
        at, trained = 0, ""
        for run in row.mask:
            trained += row.text[at : at + run.chars] if run.trained else ""
            at += run.chars
        assert at == len(row.text)
        found[row.conv_id, row.speaker, row.turn, row.text, trained] += 1
    assert found == plain_dialogues(turns)
    assert sum(found[key] for key in found if key[:2] == (2, "di")) == 904
    assert rotate_perspectives(table.limit(0)).count() == 0
