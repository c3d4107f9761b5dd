"""Token alignment against a plain version, with the same vocabulary read by another library."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import delivery
from tomo.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` of every text."""
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    # Every byte has a letter of its own in this vocabulary.
    letters = {}
    for byte in range(256):
        shown = [i for i in range(256) if chr(i).isprintable() and i not in (32, 0xA0, 0xAD)]
        letters[chr(byte if byte in shown else 256 + [i for i in range(256) if i not in shown].index(byte))] = byte
    all_groups = []
    for text in texts:
        groups: list = []
        if text:
            a = [(i, bytes(letters[c] for c in a_side.id_to_token(i)))
                 for i in a_side.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                  else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
                group: tuple = ([], [])
                at = [0, 0]
                while a or b:
                    side = 0 if a and at[0] <= at[1] else 1
                    token, data = (a, b)[side].pop(0)
                    at[side] += len(data)
                    group[side].append(token)
                    if at[0] == at[1] and at[0] in ends[0] & ends[1]:
                        groups.append(group)
                        group = ([], [])
        all_groups.append(groups)
    counts = Counter(pair for groups in all_groups for pair in {p for g in groups for p in product(*g)})
    best: Counter = Counter()
    for (left, _), n in counts.items():
        best[left] = max(best[left], n)
    rows = []
    for groups in all_groups:
        links = [p for g in groups for p in product(*g)]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                     sha256(shown.encode()).hexdigest() if shown else ""))
    return rows


def aligned(spark, texts: list[str | None]) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, place string").repartition(3)
    rows = alignment.align_tokens(docs, RANKS, PIECES).collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
            for r in sorted(rows, key=lambda r: r.doc_id)]


ODD = [None, "", " ", "a", "  two  spaces \n\n\t", "<|endoftext|></s><unk>", "ñ é 漢字 🙂🙂", " ▁x", "=" * 999,
       "\x00", "é ﬁ", "word " * 3000, "ab" * 4000]


@pytest.mark.parametrize("chunk_bytes, merged", [(1 << 24, 128), (20_000, 2)])
def test_alignment_equals_plain_version(spark, monkeypatch, chunk_bytes, merged):
    """With small chunks, counts come together from many groups of chunks."""
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(alignment, "MERGED_CHUNKS", merged)
    monkeypatch.setattr(alignment, "ENCODED_AT_ONCE", min(chunk_bytes, 1 << 20))
    texts = [r.text for r in spark.read.parquet(f"{delivery('sf0.001')}/documents.parquet").collect()]
    texts = [*ODD, *texts, *texts[:9], *ODD]
    assert aligned(spark, texts) == plain_alignment(texts)


def test_no_documents(spark):
    assert aligned(spark, []) == []
