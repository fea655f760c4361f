import zlib

from tallyhouse.llm.rows import held_out
from tallyhouse.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.support import TEXT_SCHEMA, prose
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, good int"


def test_one_third_of_ids_are_held_out(frame):
    split_df = frame("doc_id long", None, *range(-3, 20)).select("doc_id", held_out())
    assert collect_sorted_rows(split_df) == [
        (None, False),
        *((n, zlib.crc32(str(n).encode()) % 3 == 1) for n in range(-3, 20)),
    ]


def test_sample_respects_limits_and_is_independent_of_partitioning(frame):
    documents = frame(TEXT_SCHEMA, *((n, prose(n, 20)) for n in range(60)))
    labels = frame(LABEL_SCHEMA, *((n, int(n < 4)) for n in range(500)))
    texts, sampled_labels = sample_labelled_documents(
        documents, labels, "good", SampleLimits(documents_per_label=10)
    )
    assert (len(texts), sampled_labels.sum()) == (14, 4)
    assert (
        sample_labelled_documents(
            documents.repartition(7), labels, "good", SampleLimits(10)
        )[0]
        == texts
    )
    capped_texts, _ = sample_labelled_documents(
        documents, labels, "good", SampleLimits(10, text_bytes=400)
    )
    assert 300 < len("".join(capped_texts.to_pylist())) <= 400


def test_sample_excludes_duplicates_and_invalid_labels(frame):
    documents = frame(
        TEXT_SCHEMA,
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d"),
        (3, None),
        (4, "e"),
        (5, "f"),
        (None, "g"),
    )
    labels = frame(
        LABEL_SCHEMA, (1, 0), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1)
    )
    texts, sampled_labels = sample_labelled_documents(
        documents, labels, "good", SampleLimits()
    )
    assert sorted(zip(texts.to_pylist(), sampled_labels)) == [("", 0), ("a b c d", 1)]
    texts, _ = sample_labelled_documents(
        documents, labels, "good", SampleLimits(thin_copies=False)
    )
    assert sorted(texts.to_pylist()) == ["", "a b c d", "a b c d"]
