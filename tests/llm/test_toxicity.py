"""Tests for the clause grammar and learned toxicity lexicon. All abusive text is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from formhouse.llm import grammar, queries
from formhouse.llm.toxicity import (
    ToxicityModel,
    tokenize_clauses,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import make_dataframe

LABEL_COLUMNS = {"doc_id": "bigint", "label": "int"}
SEED_ONLY_MODEL = ToxicityModel.with_insults({})


def score_texts(*texts, model=SEED_ONLY_MODEL):
    return model.calibration(model.evidence(pa.array(texts, pa.string()))).tolist()


def test_composition_matches_applying_transducers_sequentially():
    random = Random(5)

    def random_arc(*_):
        return random.randrange(4), random.choice(grammar.SYMBOLS), random.random()

    def transduce(transducer, weighted_symbols):
        state = 0
        for symbol, weight in weighted_symbols:
            state, output, factor = transducer.arcs[state][symbol]
            yield output, weight * factor

    first, second = (grammar.Transducer.of(0, random_arc) for _ in range(2))
    clause = [(random.choice(grammar.SYMBOLS), 1.0) for _ in range(500)]
    assert list(transduce(first.compose(second), clause)) == list(
        transduce(second, transduce(first, clause))
    )


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot", True),
        ("IDIOT!!", True),
        ("well,(moron)", True),
        ("I will kill you", True),
        ("That is not true. You idiot", True),
        ("They said hello\nyou moron", True),
        ('The sign read "welcome" you moron', True),
        ("It is not raining you idiot", True),
        ("You are not an idiot", False),
        ("I don’t think you're stupid", False),
        ("I will never hurt you", False),
        ("I will kill the process", False),
        ("Somebody called me an idiot", False),
        ("The word “moron” is rude", False),
        ("An idiom about a scumble glaze", False),
    ],
)
def test_classification_depends_on_clause_context(text, toxic):
    assert (score_texts(text)[0] >= 0.5) == toxic


def test_targeting_emphasis_and_intent_increase_score():
    for scores in (
        score_texts(
            "",
            "not an idiot",
            "an idiot",
            "a total idiot",
            "you idiot",
            "you total idiot",
        ),
        score_texts("kill it", "kill you", "I will kill you"),
    ):
        assert scores == sorted(set(scores))


def test_clause_state_resets_between_texts_and_long_texts_are_not_truncated():
    assert (
        score_texts("not", "idiot", "calm. " * 200_000 + "idiot")[1:]
        == score_texts("idiot") * 2
    )


def test_punctuation_is_tokenized_separately():
    tokens = tokenize_clauses(pa.array(["«Don't», 'SHE' said…\nÉ#b"]))
    decoded_tokens = tokens.vocabulary.take(tokens.codes).to_pylist()
    assert " ".join(decoded_tokens) == '" don\'t " . she said . é b'


def test_learns_unknown_insults_by_stem_and_applies_grammar(spark):
    random = Random(6)

    def generate_toxic_text():
        return " ".join(
            f"zork{random.randrange(10**6)} {generate_text(random, 9)}"
            for _ in range(2)
        )

    rows = [
        (
            n,
            generate_text(random, 50)
            + (f" {generate_toxic_text()}" if n % 5 == 0 else ""),
            "a",
        )
        for n in range(200)
    ]
    labels = make_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABEL_COLUMNS
    )
    model = fit_toxicity_model(documents(spark, rows), labels)

    assert model.lexicon.keys() - SEED_ONLY_MODEL.lexicon.keys() == {"zork*"}
    scores = score_texts(
        generate_toxic_text(),
        generate_text(random, 5_000),
        "you are not a zorkling",
        model=model,
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]


def test_held_out_recall_exceeds_threshold_per_class(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(scored) == len(read_sample_rows(sample_dir, "documents"))
    held_out_rows = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out_rows
            if row["toxic"] == label
        ]
        assert predictions.count(label) / len(predictions) > min_recall


@pytest.mark.parametrize(
    "labels", [[], [(-6, 1), (-3, 0), (0, None)], [(3, 1), (6, 0), (6, 1)]]
)
def test_falls_back_to_seed_lexicon_with_edge_case_rows_and_uninformative_labels(
    spark, labels
):
    corpus = documents(spark, [*make_edge_case_rows(), (1_000, "you idiot", None)])
    model = fit_toxicity_model(corpus, make_dataframe(spark, labels, LABEL_COLUMNS))
    filtered_df = drop_toxic(corpus, model, 0.5)
    assert filtered_df.columns == corpus.columns and filtered_df.count() == len(
        make_edge_case_rows()
    )
    assert score_toxicity(corpus.limit(0), model).isEmpty()
