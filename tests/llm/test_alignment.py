import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrina.llm import alignment
from vitrina.llm.alignment import Alignment, align, byte_ranges, describe_alignment
from vitrina.llm.subwords import byte_level_tokenizer, piece_tokenizer, piece_tokens, tokenizer_file
from vitrina.session import scratch_dir
from tests.llm.helpers import docs, prose

TEXTS = ["The quick brown fox; it's 3,5 km!", " leading and  double   spaces ", "Größe ändert sich, naïve café", "人人生而自由 平等 😀😀 end", "\n\ttabs\r\nand lines\n\n",
         "<|endoftext|> and </s> are plain text", "a", " ", "aaaa" * 50, "x▁y is not given back", "", None]


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of a text, by walking along both lists of tokens."""
    a, b = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json")), piece_tokenizer()
    a.encode_special_tokens = True
    a_bytes, b_bytes = byte_level_tokenizer().decode_tokens_bytes(range(50_256)), piece_tokens(b)

    def groups(text):
        if not text:
            return []
        left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if b"".join(b_bytes[i] for i in right) != (" " + text).encode():
            return []
        out, reach, place = [], 0, 0
        x, y = [], []
        for token in left:
            x.append(token)
            reach += len(a_bytes[token])
            while place < reach:
                y.append(right.pop(0))
                place += len(b_bytes[y[-1]])
            if place == reach:
                out.append((x, y))
                x, y = [], []
        return out
    return groups


def plain_rows(texts, groups):
    found = [groups(text) for text in texts]
    linked = [Counter((a, b) for x, y in parts for a in x for b in y) for parts in found]
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = Counter()
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    for parts, pairs in zip(found, linked):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in parts)
        yield (sum(len(x) for x, _ in parts), sum(len(y) for _, y in parts), len(parts), sum(pairs.values()),
               sum(times for pair, times in pairs.items() if counts[pair] == best[pair[0]]), sum(times * counts[pair] for pair, times in pairs.items()),
               sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("range_chars", [200_000, 60, 7])
def test_rows_equal_plain_alignment_for_any_range(spark, plain_groups, range_chars):
    texts = [*TEXTS, *(prose(i, 30) for i in range(20)), " ".join(random.Random(1).choice(TEXTS[:6]) for _ in range(60)), "longwordwithoutanyspaces" * 100, prose(3, 30)]
    aligned = align(docs(spark, list(enumerate(texts))), range_chars=range_chars)
    found = sorted(map(tuple, describe_alignment(aligned, scratch_dir(spark, "links")).collect()))
    assert [row[1:] for row in found] == list(plain_rows(texts, plain_groups))


def test_ranges_cover_the_text_once():
    for text in [" " + "ab cd " * 400, " " + "word" * 2000 + " end of it", " x"]:
        for size in (3, 50, 1999):
            ranges = list(byte_ranges(text, size))
            assert "".join(part.encode()[skipped:skipped + length].decode() for part, skipped, length in ranges) == text
            assert sum(len(part) for part, *_ in ranges) < 8 * len(text) + 10


def test_repeated_rows_and_no_rows(spark, plain_groups):
    text = "two rows of one document"
    rows = describe_alignment(align(docs(spark, [(1, text), (1, text), (None, text)])), scratch_dir(spark, "links")).collect()
    assert {tuple(row)[1:] for row in rows} == set(plain_rows([text] * 3, plain_groups)) and len(rows) == 3
    assert describe_alignment(align(docs(spark, [])), scratch_dir(spark, "links")).count() == 0


@pytest.mark.parametrize("range_chars", [200_000, 60])
def test_documents_are_described_without_handing_on_their_tokens(spark, plain_groups, range_chars):
    texts = [*TEXTS, *(prose(i, 30) for i in range(20)), "end \n", "\u3000wide\u3000 spaces\u00a0 é à", "x\x1c y\x85 z  ", prose(3, 30)]
    aligned = Alignment(docs(spark, list(enumerate(texts))), range_chars=range_chars)
    assert not any(kind.startswith("array") for _, kind in aligned.short.dtypes)
    found = sorted(map(tuple, describe_alignment(aligned, scratch_dir(spark, "links")).collect()))
    assert [row[1:] for row in found] == list(plain_rows(texts, plain_groups))


def test_forgotten_words_are_aligned_again(monkeypatch):
    parts = [" " + text if text else None for text in [*TEXTS, *(prose(i % 7, 30) for i in range(20))]]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(parts)), "part": parts})

    def rows():
        return [row for found in alignment._token_rows(alignment._spelled_texts(iter([batch]), None)) for row in found.to_pylist()]

    expected = rows()
    monkeypatch.setattr(alignment, "TEXT_BYTES", 300)
    assert rows() == expected
    monkeypatch.setattr(alignment, "WORD_CHARS", 500)
    assert rows() == expected
