from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tallyhouse.llm.language import (
    NUM_PROBES,
    LanguageFilterConfig,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tallyhouse.llm.queries import DOCUMENTS, document_languages
from tallyhouse.sources.files import read_table
from tests.llm.support import (
    SYLLABLES,
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import get_feed_dir, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# Use ten synthetic languages so that the language bitmask spans more than one byte.
LANGUAGES = {
    f"l{n}": [
        chr(0x430 + 3 * n + offset) + vowel for offset in range(3) for vowel in "aeo"
    ]
    for n in range(10)
}


@pytest.fixture(scope="module")
def filters(frame):
    rows = [
        (prose(lang, 900 - 10 * n, syllables), lang)
        for n, (lang, syllables) in enumerate(LANGUAGES.items())
    ]
    mislabelled_row = (prose("wrong", 30, LANGUAGES["l9"]), "l0")
    return fit_language_filters(
        frame(
            LABELLED_SCHEMA,
            *rows,
            mislabelled_row,
            (None, "l1"),
            ("", "l2"),
            ("unlabelled", None),
        )
    )


def test_identifies_each_language_despite_label_noise(filters):
    predictions, scores = filters.identify(
        pa.array(
            [prose("new", 5, syllables).upper() for syllables in LANGUAGES.values()]
        )
    )
    assert predictions.to_pylist() == list(LANGUAGES)
    assert scores.min() > 0.9


def test_prediction_uses_full_text(filters):
    text = f"{prose(1, 2000, LANGUAGES['l1'])} {prose(2, 3000, LANGUAGES['l8'])}"
    assert filters.identify(pa.array([text]))[0].to_pylist() == ["l8"]


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    masks = filters.masks.copy()
    rates = filters.false_positive_rates.copy()
    masks[:, 0] |= np.random.default_rng(0).random(len(masks)) < 0.95
    text = pa.array([f"{prose(1, 400, LANGUAGES['l5'])} {prose(2, 200)}"])
    assert LanguageFilters(filters.languages, masks, rates).identify(text)[
        0
    ].to_pylist() == ["l0"]
    rates[0] = 0.95**NUM_PROBES
    assert LanguageFilters(filters.languages, masks, rates).identify(text)[
        0
    ].to_pylist() == ["l5"]


def test_only_texts_without_letters_are_undetermined(frame, filters):
    rows = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(
                frame(TEXT_SCHEMA, *make_edge_case_rows(1), (8, "12 + 3 😀"))
            ),
            filters,
        )
    )
    assert [(doc_id, score) for doc_id, lang, score in rows if lang == "und"] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (8, 0),
    ]
    assert len(rows) == 10 and all(0 <= score <= 1 for _, _, score in rows)
    assert rows[4] == (4, "l0", 0)


def test_empty_training_set_predicts_undetermined(frame):
    empty_filters = fit_language_filters(frame(LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(frame(TEXT_SCHEMA, (1, "word")), empty_filters)
    ) == [(1, "und", 0)]
    assert identify_languages(frame(TEXT_SCHEMA), empty_filters).count() == 0


def test_fits_hundreds_of_languages_within_size_limit(frame):
    alphabets = {
        f"l{n:03}": [chr(0x4E00 + 3 * n + offset) for offset in range(3)]
        for n in range(300)
    }
    rows = [(prose(lang, 60, alphabet), lang) for lang, alphabet in alphabets.items()]
    model = fit_language_filters(
        frame(LABELLED_SCHEMA, *rows), LanguageFilterConfig(max_bytes=1 << 20)
    )
    assert model.masks.nbytes <= 1 << 20
    assert model.identify(
        pa.array([prose("new", 9, alphabet) for alphabet in alphabets.values()])
    )[0].to_pylist() == [*alphabets]


@pytest.mark.parametrize(
    ("min_relative_share", "min_share"), [(0, 0), (0.3, 0), (0, 0.004)]
)
def test_bloom_filters_match_exact_ngram_sets(frame, min_relative_share, min_share):
    def get_ngrams(text):
        return [
            f" {word} "[start : start + n]
            for word in text.split()
            for n in (2, 3, 4)
            for start in range(len(word) + 3 - n)
        ]

    train_texts = {
        lang: prose(lang, 400 - n, SYLLABLES[4 * n : 4 * n + 9])
        for n, lang in enumerate("abc")
    }
    counts_by_lang = {
        lang: Counter(get_ngrams(text)) for lang, text in train_texts.items()
    }
    freqs_by_lang = {
        lang: Counter(
            {ngram: count / counts.total() for ngram, count in counts.items()}
        )
        for lang, counts in counts_by_lang.items()
    }

    def contains_ngram(lang, ngram):
        threshold = max(
            min_share,
            min_relative_share * max(freqs[ngram] for freqs in freqs_by_lang.values()),
        )
        return ngram in freqs_by_lang[lang] and freqs_by_lang[lang][ngram] >= threshold

    test_texts = [prose(n, 12, SYLLABLES[n : n + 6]) for n in range(14)]
    config = LanguageFilterConfig(min_relative_share, min_share)
    model = fit_language_filters(
        frame(LABELLED_SCHEMA, *((text, lang) for lang, text in train_texts.items())),
        config,
    )
    for text, prediction, score in zip(
        test_texts, *model.identify(pa.array(test_texts))
    ):
        hit_rates = {
            lang: np.mean([contains_ngram(lang, ngram) for ngram in get_ngrams(text)])
            for lang in train_texts
        }
        assert (
            hit_rates[prediction.as_py()]
            == max(hit_rates.values())
            == pytest.approx(score, abs=1e-6)
        )


def test_held_out_accuracy(spark):
    feed_dir = get_feed_dir("sf0.1")
    holdout_df = (
        document_languages(spark, feed_dir)
        .filter("held_out")
        .join(read_table(spark, feed_dir, DOCUMENTS), "doc_id")
    )
    assert holdout_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
