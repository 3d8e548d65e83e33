"""Test encoding against SentencePiece and a reference Viterbi search, and check round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pubweave.llm.jobs import TOKENIZER_FILE, load_vocabulary, sentence_piece_tokens
from pubweave.llm.piece_scan import multiply
from pubweave.llm.piece_vocabulary import Vocabulary
from pubweave.llm.sentence_pieces import decode_ids, encode_documents
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


@pytest.mark.parametrize("giant_chars, chunk_chars", [(10**6, 512), (20, 7), (300, 64)])
def test_token_ids_match_sentencepiece_regardless_of_chunking(
    spark, vocabulary, library, giant_chars, chunk_chars
):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    # The segmentation of a repeated-character run depends on where the run starts.
    runs = [
        "a" * 1001,
        " " * 333,
        "x" + "=" * 700 + "  y ",
        "ab" * 400,
        "東京" * 200,
        "a▁b",
    ]
    random_piece_texts = [
        "".join(rng.choices(pieces, k=rng.randrange(1, 200))) for _ in range(60)
    ]
    random_char_texts = ["".join(rng.choices("et ain\n", k=400)) for _ in range(20)]
    rows = [*enumerate(runs + random_piece_texts + random_char_texts), *EDGE_CASE_ROWS]

    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, giant_chars, chunk_chars
    )
    expected = [
        (
            (n, None, None, None, "clash")
            if text is None
            else (
                n,
                library.encode(text),
                len(library.encode(text)),
                "▁" not in text,
                "clash",
            )
        )
        for n, text in rows
    ]
    columns = ("doc_id", "token_ids", "n_tokens", "round_trip", "digest")
    assert collect_sorted_rows(encoded_df, *columns) == sort_rows(expected)


def test_unigram_encoding_finds_viterbi_path_across_chunks(spark):
    rng = random.Random(3)
    pieces = sorted(
        {" ", *"abc"} | {"".join(rng.choices("abc", k=2 + n % 4)) for n in range(80)}
    )
    ids = {piece: 257 + n for n, piece in enumerate(pieces)}
    scores = np.array([0.0] * 257 + [-rng.uniform(1, 9) for _ in pieces])
    texts = ["".join(rng.choices("abc", k=size)) for size in (1, 30, 200, 777)]

    def compute_viterbi_score(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            candidates = [piece for piece in pieces if text.endswith(piece, 0, end)]
            best.append(
                max(best[end - len(piece)] + scores[ids[piece]] for piece in candidates)
            )
        return best[-1]

    model = Vocabulary.from_pieces(ids, scores, 0, list(range(1, 257)))
    encoded_df = encode_documents(documents(spark, enumerate(texts)), model, 50, 3)
    for text, token_ids, round_trip in collect_sorted_rows(
        encoded_df, "text", "token_ids", "round_trip"
    ):
        assert round_trip and scores[token_ids].sum() == pytest.approx(
            compute_viterbi_score(f" {text}")
        )


def test_transfer_matrix_multiplication_is_associative():
    rng = random.Random(4)
    a, b, c = (
        {
            i: {j: (rng.randrange(50), None) for j in rng.sample(range(4), 2)}
            for i in range(4)
        }
        for _ in range(3)
    )

    def get_scores(matrix):
        return {(i, j): cell[0] for i, row in matrix.items() for j, cell in row.items()}

    assert get_scores(multiply(multiply(a, b), c)) == get_scores(
        multiply(a, multiply(b, c))
    )


def test_decode_handles_special_invalid_and_null_ids(spark, vocabulary, library):
    hello_ids = library.encode(" Hello 🙂")
    cases = [
        ([1, *hello_ids, 2], " Hello 🙂"),
        ([], ""),
        (None, None),
        ([0, -1, 10**6, None], "\ufffd" * 4),
        ([library.piece_to_id("<0xFF>")], "\ufffd"),
    ]
    df = make_df(spark, cases, "ids array<int>, text string")
    for text, decoded in df.select("text", decode_ids("ids", vocabulary)).collect():
        assert decoded == text


def test_empty_input(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(ValueError, match="within words"):
        Vocabulary.from_pieces({"a": 1, " ": 2, "a a": 3}, np.zeros(4), 0, [])


def test_job_encodes_every_document(spark, sample_dir, library):
    docs = read_table_rows(sample_dir, "documents")
    encoded_df = sentence_piece_tokens(spark, sample_dir).drop("n_tokens")
    assert collect_sorted_rows(encoded_df) == sorted(
        (d["doc_id"], library.encode(d["text"]), True) for d in docs
    )
