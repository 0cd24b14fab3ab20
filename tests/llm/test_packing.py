import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.odd_rows import documents, odd_texts, prose
from webtraffic.llm.packing import END_OF_DOCUMENT, pack_documents
from webtraffic.llm.tokens import encoder, default_vocabulary, length_histogram, token_lengths


def _ids(texts):
    """Ids by the library whose vocabulary file this is."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizer_library(spark):
    rng = random.Random(1)
    texts = [t for t in odd_texts(rng)] + [
        "".join(rng.choices(" \n\t　ab'1é,", k=rng.randint(1, 40))) for _ in range(500)
    ]
    encode = encoder(default_vocabulary()).encode
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == _ids(texts)


def test_pieces_rebuild_every_document_and_fill_every_window(spark):
    rng = random.Random(2)
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 900)) for _ in range(150)]
    rows = pack_documents(documents(spark, texts).repartition(3)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, ids in enumerate(_ids(texts)):
        pieces = sorted(by_document[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids, END_OF_DOCUMENT]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    groups = defaultdict(set)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        window = sum(r.length for r in pieces)
        assert {r.window for r in pieces} == {window} and window <= 2048 and window & (window - 1) == 0
        groups[pieces[0].step_group].add((window, pieces[0].sequence_id))
    for group in groups.values():
        assert len({w for w, _ in group}) == 1 and sum(w for w, _ in group) <= 16_384


def test_empty_table_packs_to_nothing(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_length_histogram_answers_every_limit(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 60)) for _ in range(80)]
    lengths = [len(ids) for ids in _ids(texts)]
    rows = length_histogram(token_lengths(documents(spark, texts)), bin_width=50).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert r.documents == lengths.count(r.n_tokens)
        assert (r.documents_at_least, r.tokens_at_least) == (len(longer), sum(longer))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share_at_most - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12
    assert length_histogram(token_lengths(documents(spark, texts).limit(0))).count() == 0
