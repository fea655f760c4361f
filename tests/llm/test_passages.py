import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.minhash import find_similar_sets, tune_banding
from tallyhouse.llm.passages import (
    Passages,
    PassageDedupConfig,
    drop_repeated_passages,
    trim_repeated_passages,
)
from tallyhouse.llm.queries import trimmed_documents
from tallyhouse.llm.rows import join_with_bloom_filter
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    prose,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tests.support import (
    get_feed_dir,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


def get_paragraph_spans(text):
    passages = Passages(pa.array([text]), PassageDedupConfig())
    return list(
        zip(passages.paragraph_starts.tolist(), passages.paragraph_sizes.tolist())
    )


def get_shingles(tokens):
    return list(zip(*(tokens[offset:] for offset in range(5))))


def expected_remaining_words(rows):
    """Return each document's remaining words by comparing all overlapping paragraphs and indexing all windows."""
    removed_positions = defaultdict(set)
    first_doc_by_window = {}
    paragraphs = {}
    shingle_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        tokens = text.encode().lower().split()
        for pos in range(len(tokens) - 49):
            if (
                first_doc_by_window.setdefault(
                    b" ".join(tokens[pos : pos + 50]), doc_id
                )
                < doc_id
            ):
                removed_positions[doc_id].update(range(pos, pos + 50))
        for start, size in get_paragraph_spans(text):
            paragraphs[doc_id, start, size] = get_shingles(tokens[start : start + size])
            for shingle in set(paragraphs[doc_id, start, size]):
                shingle_index[shingle].append((doc_id, start, size))
    overlaps = Counter(
        pair
        for postings in shingle_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * len({*paragraphs[a], *paragraphs[b]})
    ]
    roots = brute_force_components(paragraphs, edges)
    near_duplicate_positions = defaultdict(set)
    seen_positions = defaultdict(set)
    for (doc_id, start, size), root in roots.items():
        if root[0] < doc_id:
            near_duplicate_positions[doc_id].update(range(start, start + size))
            for pos, shingle in enumerate(paragraphs[doc_id, start, size], start):
                if any(
                    paragraph[0] < doc_id and roots[paragraph] == root
                    for paragraph in shingle_index[shingle]
                ):
                    seen_positions[doc_id].update(range(pos, pos + 5))
    for doc_id, positions in near_duplicate_positions.items():
        new_positions = positions - seen_positions[doc_id]
        runs = (range(pos, pos + 8) for pos in new_positions)
        removed_positions[doc_id] |= positions.difference(
            *filter(new_positions.issuperset, runs)
        )
    return {
        doc_id: [
            word
            for pos, word in enumerate(text.split())
            if pos not in removed_positions[doc_id]
        ]
        for doc_id, text in rows
    }


def insert_line_breaks(text, *positions):
    return "\n".join(
        " ".join(text.split()[start:end])
        for start, end in pairwise([0, *positions, None])
    )


def make_edited_text(seed, count, *positions):
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(words(seed, count))
    )


def assert_trimmed(trimmed_df, rows):
    expected = expected_remaining_words(rows)
    originals = dict(rows)
    assert trimmed_df.count() == len(rows)
    for doc_id, text, removed_count, spans in trimmed_df.collect():
        assert text.split() == expected[doc_id]
        assert removed_count == len(originals[doc_id].split()) - len(text.split())
        assert (
            sum(len(originals[doc_id][start:end].split()) for start, end in spans)
            == removed_count
        )
        assert removed_count or text == originals[doc_id]


def test_lsh_banding_meets_target_recall():
    banding = tune_banding(0.8, 0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.05
    hashes = np.random.default_rng(0).integers(2**64, size=(5000, 50), dtype=np.uint64)
    left_keys, right_keys = (
        banding.keys(sets.ravel(), np.full(5000, 45))
        for sets in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.997


def test_jaccard_similarity_is_exact_at_threshold():
    sets = pa.array([list(range(9)), list(range(1, 10)), list(range(2, 11)), [77]])
    assert np.argwhere(np.triu(find_similar_sets(sets, 0.8), 1)).tolist() == [
        [0, 1],
        [1, 2],
    ]


def test_deduplication_matches_brute_force(frame, as_if_large):
    edit_chain = [
        make_edited_text("chain", 100, *range(10, 10 * step + 1, 10))
        for step in range(8)
    ]
    large_cluster = [
        make_edited_text("crowd", 120, n, (7 * n) % 120) for n in range(60)
    ]
    embedded_duplicates = [
        f"{prose(n, 40)} {prose('pasted', size)} {prose(-n, 40)}"
        for n, size in enumerate((60, 60, 50, 49), 1)
    ]
    multiline_duplicates = [
        "\n".join(prose(("line", line), 9) for line in range(7))
    ] * 2
    bodies = [
        *edit_chain,
        *large_cluster,
        *embedded_duplicates,
        *multiline_duplicates,
        *[prose("short", 30)] * 3,
        "\n".join([prose("self", 60)] * 2),
    ]
    rows = [
        (100 - n, f"{prose(('head', n), 55)}\n{body}\n{prose(('tail', n), 5)}")
        for n, body in enumerate(bodies)
    ]
    rows += [
        (0, rows[3][1]),
        (200, rows[3][1]),
        (201, prose("copied", 50)),
        (202, prose("copied", 50).upper()),
    ]
    assert_trimmed(
        trim_repeated_passages(
            frame(TEXT_SCHEMA, *rows), PassageDedupConfig(tile_members=8)
        ),
        rows,
    )


def test_removes_near_duplicate_passages_with_short_lines(frame):
    # The texts and their edits are synthetic.
    verse = insert_line_breaks(prose("verse", 200), *range(10, 200, 10))
    opening = prose("opening", 60)
    shortened_lines = [
        line.partition(" ")[2] if n % 4 == 3 else line
        for n, line in enumerate(verse.split("\n"))
    ]
    ending = insert_line_breaks(prose("ending", 60), 20, 40)
    texts = [
        insert_line_breaks(make_edited_text("note", 96, *positions), 25, 73, 75)
        for positions in ((), (30, 65))
    ]
    texts += [
        verse,
        "\n".join([opening, *shortened_lines[:16], *verse.split("\n")[16:]]),
    ]
    texts += [
        insert_line_breaks(make_edited_text("verse", 50, 25), 10, 20, 30, 40)
        + "\n"
        + ending,
        *[prose("short", 30)] * 4,
    ]
    trimmed = collect_sorted_rows(
        trim_repeated_passages(frame(TEXT_SCHEMA, *enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in trimmed] == [
        texts[0],
        "",
        verse,
        opening,
        ending,
        *texts[5:],
    ]


def test_paragraph_spans_match_hand_computed_values():
    blocks = [
        insert_line_breaks(prose(1, 130), 10, 70, 100),
        insert_line_breaks(prose(2, 110), 30, 60, 90),
        prose(3, 30),
        prose(4, 30),
    ]
    assert get_paragraph_spans("\n\n".join(blocks)) == [
        (10, 60),
        (70, 60),
        (130, 60),
        (130, 110),
        (190, 50),
        (240, 60),
    ]


def test_paragraph_sizes_are_bounded_and_insertion_preserves_distant_boundaries():
    lines = [prose(n, 5 + n % 30) for n in range(600)]
    before, after = (
        set(get_paragraph_spans("\n".join(version)))
        for version in (lines, [*lines[:9], "two more", *lines[9:]])
    )
    assert {(start + 2, size) for start, size in before if start > 800} == {
        span for span in after if span[0] > 802
    }
    assert all(
        50 <= size <= 600
        for _, size in [*before, *get_paragraph_spans("la la\n" * 5000)]
    )


def test_extended_document_retains_all_new_content(frame):
    texts, expected = [], []
    for case, separator in enumerate(["\n\n", "\n", " "]):
        old, new = (
            [prose((case, version, n), 40) for n in range(count)]
            for version, count in (("old", 100), ("new", 20))
        )
        with_insertions = [
            f"{text}{separator}{prose((case, n), 9)}" if n % 10 == 5 else text
            for n, text in enumerate(old)
        ]
        texts += [
            separator.join(old),
            separator.join(old + new),
            separator.join(with_insertions),
        ]
        expected += [
            separator.join(old),
            separator.join(new),
            separator.join(prose((case, n), 9) for n in range(5, 100, 10)),
        ]
    assert collect_sorted_rows(
        trim_repeated_passages(frame(TEXT_SCHEMA, *enumerate(texts))), "doc_id", "text"
    ) == [*enumerate(expected)]


def test_detects_injected_near_duplicate_paragraphs(frame):
    """An edit every 45 to 50 words leaves no identical window, so only MinHash LSH can detect these duplicates."""
    rng = random.Random(0)
    rows = []
    injected_sizes = {}
    for n in range(200):
        size, step = rng.randint(60, 400), rng.randint(45, 50)
        versions = [
            make_edited_text(n, size),
            make_edited_text(n, size, *range(step - 1, size, step)),
        ]
        original_shingles, edited_shingles = (
            set(get_shingles(text.split())) for text in versions
        )
        if len(original_shingles & edited_shingles) >= 0.8 * len(
            original_shingles | edited_shingles
        ):
            for doc_id, text in zip((n, 1000 + n), versions):
                body = insert_line_breaks(text, *range(12, size, 12)) if n % 2 else text
                rows.append(
                    (
                        doc_id,
                        f"{prose(('head', doc_id), 30)}\n\n{body}\n\n{prose(('tail', doc_id), 30)}",
                    )
                )
            injected_sizes[1000 + n] = size
    removed_counts = dict(
        collect_sorted_rows(
            trim_repeated_passages(frame(TEXT_SCHEMA, *rows)), "doc_id", "removed_words"
        )
    )
    assert len(injected_sizes) > 150 and all(
        count <= injected_sizes.get(doc_id, 0)
        for doc_id, count in removed_counts.items()
    )
    assert (
        np.mean(
            [removed_counts[doc_id] == size for doc_id, size in injected_sizes.items()]
        )
        >= 0.9
    )


def test_bloom_filter_join_avoids_shuffling_unmatched_rows(spark, as_if_large):
    texts_df = spark.range(4000).selectExpr(
        "nullif(id, 7) AS doc_id", "string(id) AS text"
    )
    lookup_df = spark.range(0, 4000, 10).selectExpr("id AS doc_id", "-id AS mark")
    for how in ("inner", "left"):
        assert collect_sorted_rows(
            join_with_bloom_filter(texts_df, lookup_df, how)
        ) == collect_sorted_rows(texts_df.join(lookup_df, "doc_id", how))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_ids = collect_sorted_values(
        join_with_bloom_filter(texts_df, lookup_df, "left").withColumn(
            "task", spark_partition_id()
        ),
        "task",
    )
    assert (
        400
        <= sum(partition_id < shuffle_partitions for partition_id in partition_ids)
        < 800
    )


def test_whitespace_and_spans_around_removed_passage(frame):
    passage = prose("passage", 50)
    original = passage.replace(" ", "\n")
    texts = [original, f"é  é\n{passage} after\n", f"before {passage}\n\nnext"]
    texts += [f"{passage.upper()} end", f"a {passage} b"]
    trimmed = trim_repeated_passages(
        frame(TEXT_SCHEMA, *enumerate(texts)), PassageDedupConfig(similarity=1.0)
    )
    trimmed = collect_sorted_rows(trimmed, "doc_id", "text", "removed_spans")
    assert [text for _, text, _ in trimmed] == [
        original,
        "é  é\nafter\n",
        "before\n\nnext",
        "end",
        "a b",
    ]
    assert [tuple(span) for span in trimmed[1][2]] == [(5, 5 + len(passage))]


def test_preserves_edge_case_rows_and_drops_only_fully_trimmed_duplicate(frame):
    expected_rows = [
        *make_edge_case_rows(1),
        (None, prose("repeated", 70)),
        (8, prose("nameless", 70)),
    ]
    documents_df = with_conflicting_columns(
        frame(TEXT_SCHEMA, *expected_rows, (9, prose("long", 60_000)))
    )
    assert collect_sorted_rows(
        drop_repeated_passages(documents_df)
    ) == collect_sorted_rows(
        with_conflicting_columns(frame(TEXT_SCHEMA, *expected_rows))
    )


def test_empty_input_returns_no_rows(frame):
    assert trim_repeated_passages(frame(TEXT_SCHEMA)).count() == 0


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="shingle"):
        PassageDedupConfig(min_words=4)


def test_corpus_deduplication_matches_brute_force(spark):
    feed_dir = get_feed_dir("sf0.01")
    rows = list(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", feed_dir)
            .to_pydict()
            .values()
        )
    )
    assert_trimmed(trimmed_documents(spark, feed_dir), rows)
