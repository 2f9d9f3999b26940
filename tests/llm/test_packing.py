import os
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrina.llm.packing import hilbert_keys, pack_documents
from tests.llm.helpers import docs, prose


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1).tolist()) == {1}


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark):
    rows = [(i, prose(i, i * 7 % 90)) for i in range(200)] + [(5, prose(5, 35)), (None, "one"), (300, None), (301, ""), (302, "<|endoftext|> as text"),
                                                              (303, prose(9, 4000))]
    found = pack_documents(docs(spark, rows), size=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in rows)
    whole, parts = [], {}
    for piece in found:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        parts.setdefault(piece.sequence_id, []).append((piece.offset, len(ids)))
        whole.append((piece.doc_id or -1, piece.doc_tokens, piece.start, ids))
    for sequence in parts.values():
        sequence.sort()
        assert [offset for offset, _ in sequence] == [sum(length for _, length in sequence[:i]) for i in range(len(sequence))]
        filled = sum(length for _, length in sequence)
        assert filled <= 64 and filled & (filled - 1) == 0
    # Pieces of repeated rows pair up in any way, as they hold the same ids.
    by_doc = {}
    for doc_id, tokens, start, ids in sorted(whole):
        by_doc.setdefault((doc_id, tokens), {}).setdefault(start, []).append(ids)
    assert sum(len(ids) for *_, ids in whole) == sum(map(len, expected))
    single = [sum((ids for _, (ids, *_) in sorted(starts.items())), []) for (doc_id, _), starts in by_doc.items() if doc_id != 5]
    assert sorted(single) == sorted(ids for ids, (doc_id, _) in zip([[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in rows], rows) if doc_id != 5)


def test_alike_documents_are_neighbours(spark):
    rows = [(i, prose(i % 40 + 1000 * (i % 4), 120, ("etao", "insh", "rdlc", "umwf")[i % 4])) for i in range(200)]
    order = [row.doc_id % 4 for row in pack_documents(docs(spark, rows)).orderBy("sequence_id", "offset").where("start = 0").collect()]
    # In a random order three of four neighbours would differ in their letters.
    assert sum(a != b for a, b in zip(order, order[1:])) < 60


def test_no_rows_and_sizes_that_are_no_power_of_two(spark):
    assert pack_documents(docs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs(spark, []), size=1000)
