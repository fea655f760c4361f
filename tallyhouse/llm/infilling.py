"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using repeated regex captures to split texts.

The ``regex`` library keeps every capture of a repeated group, so one ``fullmatch`` of ``(unit)*`` splits a whole text
into units, and ``match.ends(1)`` gives the unit count and both split offsets without a loop. Only that step runs in
Python, and it returns just three integers; sampling, reordering and restoring use native Spark expressions. No shuffle
is needed.
"""

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions.columns import map_label
from tallyhouse.llm.rows import text_or_empty, unpack_row, pack_row

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")

# The order of the parts in each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

# Match possessively in runs of this many units. With a plain star the regex engine would save backtracking state at
# every unit and run out of memory on texts with millions of units.
UNITS_PER_RUN = 1024

SPLIT_COLUMNS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class InfillingConfig:
    """Split settings and sentinel markers for the FIM transformation.

    Splits fall between matches of the regular expression ``unit``; an unmatched character counts as its own unit.
    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those begin with the suffix.
    """

    unit: str = r"[A-Za-z]+|[^A-Za-z]"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must not be empty")
        for (part, marker), (other_part, other_marker) in product(
            self.marks.items(), repeat=2
        ):
            overlaps = any(
                other_marker.startswith(marker[start:])
                for start in range(1, len(marker))
            )
            if overlaps or (part != other_part and marker in other_marker):
                raise ValueError(
                    f"the marks {marker!r} and {other_marker!r} can overlap, so texts could not be restored"
                )

    @property
    def marks(self) -> dict[str, str]:
        return dict(zip(PARTS, (self.prefix_mark, self.middle_mark, self.suffix_mark)))

    @property
    def units(self) -> str:
        """A pattern that fully matches any text, capturing group 1 once per unit."""
        return rf"(?:((?:{self.unit})|(?s:.)){{1,{UNITS_PER_RUN}}}+)*+"


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to ``text`` and add n, form, prefix_chars and middle_chars, keeping all rows and other columns.

    A text of ``n`` units, regardless of length, is split at two of its n + 1 boundaries, sampled by hashing its doc_id.
    Equal split points give an empty middle. ``form`` is "psm" or "spm", where each part follows its marker, or "plain",
    where the text is unchanged and the lengths are null. Texts that are empty or already contain a marker stay plain,
    and a null text becomes an empty string.

    Duplicate rows get the same result, rows with a null id share the same hash, and empty input gives empty output.
    Existing columns with the same names as the added ones are overwritten.
    """
    hash_key = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    hashed_df = documents.select(
        pack_row(), text_or_empty(), sha2(hash_key, 256).alias("draws")
    )
    first_hash, second_hash, apply_hash, format_hash = (
        conv(substring("draws", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )

    is_plain = (col("text") == "") | (apply_hash % 100 >= config.percent)
    for marker in config.marks.values():
        is_plain |= col("text").contains(marker)
    form = (
        when(is_plain, PLAIN)
        .when(format_hash % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_df = hashed_df.select(
        "row",
        "text",
        form.alias("form"),
        _split_lengths_column(config, first_hash, second_hash).alias("cuts"),
    )

    length_cols = {
        name: when(col("form") != PLAIN, col("cuts")[name])
        for name in SPLIT_COLUMNS[1:]
    }
    result_df = split_df.withColumns(
        {"text": _format_fim_text(config), "n": col("cuts.n"), **length_cols}
    )
    return unpack_row(result_df, "text", "n", "form", *length_cols)


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the ``text`` and ``form`` columns returned by ``fill_in_middle``."""

    def restore_from_format(order: tuple[str, ...]) -> Column:
        parts = {
            part: substring_index("text", config.marks[part], -1) for part in order
        }
        for part, next_part in zip(order, order[1:]):
            parts[part] = substring_index(parts[part], config.marks[next_part], 1)
        return concat(*map(parts.get, PARTS))

    return map_label(
        "form",
        {form: restore_from_format(order) for form, order in FIM_FORMATS.items()},
        col("text"),
    )


def compute_split_lengths(
    units_pattern: str, text: str, *split_hashes: int
) -> tuple[int, int, int]:
    """Return the unit count and the prefix and middle lengths in code points, using two hashes to pick the splits."""
    unit_ends = regex.fullmatch(units_pattern, text).ends(1)
    boundaries = sorted(
        split_hash % (len(unit_ends) + 1) for split_hash in split_hashes
    )
    start, end = (unit_ends[boundary - 1] if boundary else 0 for boundary in boundaries)
    return len(unit_ends), start, end - start


def _split_lengths_column(
    config: InfillingConfig, first_hash: Column, second_hash: Column
) -> Column:
    def compute_batch_splits(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        units_pattern = config.units
        rows = zip(texts, first_hashes.to_pylist(), second_hashes.to_pylist())
        splits = [
            compute_split_lengths(units_pattern, text.as_py(), *split_hashes)
            for text, *split_hashes in rows
        ]
        return pa.array(splits, pa.struct(dict.fromkeys(SPLIT_COLUMNS, pa.int64())))

    return arrow_udf(
        compute_batch_splits, ", ".join(f"{name} long" for name in SPLIT_COLUMNS)
    )("text", first_hash, second_hash)


def _format_fim_text(config: InfillingConfig) -> Column:
    text, prefix_len, middle_len = col("text"), *(
        col("cuts")[name].cast("int") for name in SPLIT_COLUMNS[1:]
    )
    parts = {
        "prefix": left(text, prefix_len),
        "middle": substr(text, prefix_len + 1, middle_len),
        "suffix": substr(text, prefix_len + middle_len + 1),
    }
    marked_parts = {
        part: concat(lit(marker), parts[part]) for part, marker in config.marks.items()
    }
    return map_label(
        "form",
        {
            form: concat(*map(marked_parts.get, order))
            for form, order in FIM_FORMATS.items()
        },
        text,
    )
