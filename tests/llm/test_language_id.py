"""Test the byte-level GRU's forward pass, gradients and predictions on unseen text."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from pubweave.llm.byte_gru import PADDING, ByteGru
from pubweave.llm.jobs import document_languages
from pubweave.llm.language_id import (
    TrainingSettings,
    identify_languages,
    train_language_model,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows

FAST_TRAINING_SETTINGS = TrainingSettings(
    hidden=8, window=24, steps=80, docs_per_language=30
)

# The same fictional news item in four unseen scripts and three unseen Latin-script languages.
FOREIGN_TEXTS = [
    "ارتفع النهر في الليل وغطى الحقول المنخفضة. وفي الصباح نقل المزارعون حيواناتهم إلى التل.",
    "夜里河水上涨，淹没了低处的田地。到了早晨，农民们已经把牲畜赶到了山脊上，在那里等待水退去。",
    "Ночью река поднялась и залила низкие поля. К утру крестьяне перегнали скот на холм.",
    "Τη νύχτα το ποτάμι φούσκωσε και σκέπασε τα χαμηλά χωράφια. Το πρωί οι αγρότες έφυγαν.",
    "Joki nousi yöllä ja peitti alavat pellot. Aamuun mennessä viljelijät olivat siirtäneet "
    "eläimensä harjulle, jossa he odottivat veden laskemista.",
    "W nocy rzeka wezbrała i zalała nisko położone pola. Do rana rolnicy przepędzili zwierzęta na "
    "wzgórze, gdzie czekali, aż woda opadnie.",
    "Sungai meluap pada malam hari dan menggenangi ladang yang rendah. Pagi harinya para petani "
    "sudah memindahkan ternak mereka ke bukit.",
]


def make_cyclic_text(letters, size, start=0):
    """Cycle through three letters, so synthetic languages differ in letter order but not frequency."""
    return "".join(letters[i % 3] for i in range(start, start + size))


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(8)
    languages = ("abc", "acb")
    samples = [
        (make_cyclic_text(lang, rng.randrange(5, 900), i), lang)
        for i in range(50)
        for lang in languages
    ]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)] + [
        (900, None, "abc"),
        (901, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return train_language_model(documents(spark, lessons), FAST_TRAINING_SETTINGS)


@pytest.fixture
def network():
    untrained = ByteGru.untrained(3, 2, np.random.default_rng(0))
    return ByteGru(*(weights.astype(np.float64) for weights in untrained))


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2], [0, 1], [2, 0], [1, PADDING]])
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PADDING]
        ).mean()

    for weights, gradients in zip(network, network.gradients(windows, labels)):
        for index in np.ndindex(*(min(size, 4) for size in weights.shape)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    def score_second_byte(*values):
        return network.probabilities(np.array(values)[:, None])[1, 0, 0]

    assert (
        len(
            {
                score_second_byte(1, 2, 3),
                score_second_byte(9, 2, 3),
                score_second_byte(1, 2, 9),
            }
        )
        == 3
    )
    assert score_second_byte(1, 2, 3, PADDING, PADDING) == pytest.approx(
        score_second_byte(1, 2, 3)
    )


def test_model_learns_byte_order_and_pools_over_full_text(spark, model):
    mixed_text = make_cyclic_text("abc", 30_000) + make_cyclic_text("acb", 70_000)
    docs_df = documents(
        spark,
        [
            (1, make_cyclic_text("ABC", 40), "acb"),
            (2, make_cyclic_text("acb", 40)),
            (3, mixed_text),
        ],
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "lang_score"
    ) == [
        (1, "abc", pytest.approx(1, abs=0.05)),
        (2, "acb", pytest.approx(1, abs=0.05)),
        (3, "acb", pytest.approx(0.7, abs=0.05)),
    ]


def reference_probabilities(model, text):
    """Apply the GRU equations one byte at a time and average the probabilities over all bytes."""
    input_weights, recurrent_weights, output_weights, bias = (
        weights.astype(float) for weights in model.network
    )

    def softsign(values):
        return values / (1 + abs(values))

    def iter_hidden_states(direction, window):
        state = np.zeros(output_weights.shape[-1])
        for byte in window:
            input_proj = input_weights[direction, :, byte]
            hidden_proj = state @ recurrent_weights[direction]
            update_gate, reset_gate = (
                1 + softsign(input_proj[:2] + hidden_proj[:2])
            ) / 2
            state = update_gate * state + (1 - update_gate) * softsign(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield state

    encoded, byte_probs = text.lower().encode(), []
    for window in (
        encoded[start : start + model.window]
        for start in range(0, len(encoded), model.window)
    ):
        for forward, backward in zip(
            iter_hidden_states(0, window),
            list(iter_hidden_states(1, window[::-1]))[::-1],
        ):
            exp_logits = np.exp(
                bias[:, 0] + output_weights[0] @ forward + output_weights[1] @ backward
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probs, axis=0)


def test_predictions_match_reference_forward_pass(spark, model):
    rng = random.Random(3)
    sizes = [1, 2, 23, 24, 25, 48, 100, 20_000]
    rows = [
        (size, "a" + "".join(rng.choices("abcABC é東", k=size - 1))) for size in sizes
    ]
    expected_probs = [
        (doc_id, reference_probabilities(model, text)) for doc_id, text in rows
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "lang_score") == [
        (doc_id, model.languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-4))
        for doc_id, probs in expected_probs
    ]


@pytest.mark.parametrize("taught", [("de", "en", "es", "fr"), ("en", "fr"), ("en",)])
def test_rejects_unseen_languages_and_keeps_held_out_docs_in_known_languages(
    spark, sample_dir, taught
):
    docs = [
        doc for doc in read_table_rows(sample_dir, "documents") if doc["lang"] in taught
    ]
    known_rows = [
        (i, doc["text"], doc["lang"] if i % 2 else None) for i, doc in enumerate(docs)
    ]
    long_texts = {
        doc["lang"]: doc["text"][:3_000] for doc in docs if len(doc["text"]) > 3_000
    }
    mixed_rows = [
        (-1, long_texts[taught[0]] + long_texts[taught[-1]]),
        (-2, long_texts["en"] + FOREIGN_TEXTS[0]),
    ]
    unseen_rows = [
        (-10 - i, text)
        for i, text in enumerate([*FOREIGN_TEXTS, " ".join(FOREIGN_TEXTS) * 50])
    ]
    mislabelled_rows = [(-30 - i, text, "en") for i, text in enumerate(FOREIGN_TEXTS)]

    docs_df = documents(spark, known_rows + mixed_rows + unseen_rows + mislabelled_rows)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
        )
    }
    held_out_ids = {doc_id for doc_id, _, label in known_rows if label is None}
    assert {doc_id for doc_id in retained_ids if doc_id < 0} == {-1, -2}
    assert len(retained_ids & held_out_ids) >= 0.99 * len(held_out_ids)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 €")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        if row.doc_id in (1, 9001, 9002, 9003):
            assert (row.lang_pred, row.lang_score, row.familiarity) == ("und", 0, 0)
        else:
            assert row.lang_pred in model.languages and 0.5 <= row.lang_score <= 1


def test_training_is_invariant_to_partitioning_and_duplicates(spark, lessons, model):
    retrained = train_language_model(
        documents(spark, lessons[::-1] + lessons[:9] * 40, 5), FAST_TRAINING_SETTINGS
    )
    assert all(map(np.array_equal, retrained.network, model.network))
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, lessons), TrainingSettings(max_languages=1)
        )


def test_duplicates_and_texts_without_letters_do_not_shrink_training_sample(
    spark, lessons, model
):
    noise_rows = lessons[:1] * 5_000 + [(i, str(i), "acb") for i in range(5_000)]
    retrained = train_language_model(
        documents(spark, lessons + noise_rows), FAST_TRAINING_SETTINGS
    )
    assert retrained.languages == model.languages
    assert all(map(np.array_equal, retrained.network, model.network))


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "text", "xx")], ("xx", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(documents(spark, rows), FAST_TRAINING_SETTINGS)
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "lang_score") == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert len(predictions) == len(true_labels)
    assert held_out.keys() == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(held_out.items() & true_labels.items()) >= 0.98 * len(held_out)
