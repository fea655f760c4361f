"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector is its count on each page of a host. Tokens that the template emits together have the
   same vector and form an equivalence class. Vectors are compared by an aggregate hash, so no task loads a whole host.
2. A class belongs to the template if it appears on several pages, contains markup, has a consistent token order, and
   is properly nested: each occurrence lies in one gap of the enclosing class. Tokens that violate this are removed
   from their class.
3. The gaps in the template are its slots. Pages with the same classes share a shape, whose article candidate is the
   innermost template element with most of the prose in its slots.
4. Shapes that differ only in optional parts form a layout, and a host may have any number of layouts. Each has its own
   article element, whose slots provide the text. Template text is dropped, as is any class that repeats after the
   article body on most pages, such as reader comments (see ``replies``).

If a page's layout has too few pages, or the page lacks the article element, it is extracted on its own, with no text
treated as template text.

Text in an element that the page marks as boilerplate is masked. It still counts towards the vectors, but is excluded
from the output unless that element is or contains the article. ``mark_article_candidates`` determines which masked
elements are article candidates. All of them are if the template shows that the unmasked text is the same on every page.
"""

from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    avg,
    bit_xor,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, map_slices, limit_arrow_batch_size
from tallyhouse.llm.markup import (
    OPENINGS,
    ROOT,
    TokenKind,
    Token,
    tokenize_with_boilerplate,
    tokens_within,
)
from tallyhouse.llm.replies import compute_reply_votes
from tallyhouse.llm.rows import deduplicate_by_key, text_or_empty
from tallyhouse.operators.lookup import skew_join, salt_for_duplicates
from tallyhouse.sources.scratch import materialize, materialize_steps

# Minimum number of distinct pages a class must appear on.
MIN_PAGES = 4

# An article element or a text belongs to a layout if more than this fraction of its pages agree on it.
MIN_SHARE = 0.5

# Fraction of a token's pages on which its position must match; the rest are assumed to be malformed.
MIN_AGREEMENT = 0.9

# Storage format for a page's tokens between passes, without their text.
SKELETON_DTYPE = np.dtype([("role", "<i8"), ("kind", "i1"), ("prose", "<i4")])
Skeleton = Sequence[tuple[int, int, int]]
BOILERPLATE_SKELETON_DTYPE = np.dtype([*SKELETON_DTYPE.descr, ("veil", "<i8")])

PLACEMENT_SCHEMA = "struct<role: long, place: int, share: double, rank: int, vote: int>"

CONTAINER_KINDS = (
    TokenKind.OPEN_CONTAINER,
    TokenKind.OPEN_DIVISION,
    TokenKind.OPEN_ARTICLE,
)
PROSE_KINDS = (TokenKind.TEXT, TokenKind.HEADLINE, TokenKind.SUBHEAD)
TITLE_KINDS = (TokenKind.HEADLINE, TokenKind.OPEN_ARTICLE)

# A titled element outranks any untitled element, regardless of depth.
TITLED_RANK = 1 << 30


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return page_id, url, the article ``text`` and ``by_template`` for each row of page_id, url and html.

    Blocks are separated by a blank line, with character references decoded and whitespace collapsed to single spaces.
    Null or empty html, or a page with no article, yields an empty string. A page without a usable url has no host.
    Pages are parsed in full regardless of length or depth. If two elements tie on prose, their common container is
    selected as the article. Duplicate rows are preserved in the output but count once for template inference. Empty
    input yields empty output, and other columns are ignored.
    """
    df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        extract_host("url").alias("host"),
        text_or_empty("html"),
    )
    with limit_arrow_batch_size(pages_df.sparkSession):
        templates_df = materialize_steps(
            lambda: infer_templates(df), pages_df.sparkSession
        )
    parsed_df = map_slices(
        df,
        _parse_pages,
        "page_id long, url string, outline long, tokens binary, texts string",
        "html",
    )
    joined_df = skew_join(
        parsed_df,
        templates_df,
        "outline",
        "left",
        spread_by=salt_for_duplicates("page_id"),
    )
    return map_slices(
        joined_df,
        _extract_articles,
        "page_id long, url string, text string, by_template boolean",
        "texts",
    )


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host name without a leading "www.", or null if the URL has no host."""
    host = regexp_extract(
        lower(url_col),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return nullif(host, lit(""))


def infer_templates(pages_df: DataFrame) -> DataFrame:
    """Infer each ``outline``'s ``article``, ``fixed`` and ``optional`` texts and ``replies`` from host and html."""
    skeletons_df = materialize(deduplicate_pages(pages_df))
    tokens_df = materialize(find_equivalence_classes(skeletons_df))
    outlines_df = deduplicate_by_key(
        skeletons_df.select("host", "outline", "tokens.role"), "outline"
    )
    roles_df = skew_join(
        outlines_df.withColumn("role", explode("role")),
        tokens_df,
        ["host", "role"],
        spread_by="outline",
    )
    classes_df = roles_df.groupBy("outline").agg(
        collect_list(struct("role", "class")).alias("members")
    )
    classes_df = materialize(
        classes_df.select(
            "outline", col("members.role").alias("roles"), col("members.class")
        )
    )
    classified_df = skew_join(
        skeletons_df.drop("tokens"), classes_df, "outline", spread_by="page"
    )
    schema = (
        f"host string, outline long, shape long, placings array<{PLACEMENT_SCHEMA}>"
    )
    placements_df = materialize(
        map_slices(classified_df, _compute_placements, schema, "skeleton")
    )

    parts_df = materialize(_find_template_parts(placements_df, tokens_df))
    templates_df = materialize(
        _build_templates(parts_df, materialize(_assign_layouts(parts_df)))
    )
    shapes_df = placements_df.select("outline", "shape").distinct()
    return skew_join(
        shapes_df, templates_df, "shape", spread_by="outline", origin=placements_df
    ).drop("shape")


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Return the skeleton and token counts of each distinct ``page``.

    Pages with the same <article> that differ only in boilerplate text are treated as duplicates.
    """
    tokens_schema = "array<struct<role: long, kind: byte, count: int>>"
    schema = (
        f"host string, page long, outline long, skeleton binary, tokens {tokens_schema}"
    )
    return deduplicate_by_key(
        map_slices(
            pages_df.select("host", "html").dropna(), _compute_skeletons, schema, "html"
        ),
        "host",
        "page",
    )


def find_equivalence_classes(skeletons_df: DataFrame) -> DataFrame:
    """Return host, role, kind, support, ``class`` and ``has_container`` for tokens in frequent classes with markup."""
    vectors_df = (
        skeletons_df.select("host", "page", inline("tokens"))
        .groupBy("host", "role")
        .agg(
            F.max("kind").alias("kind"),
            F.count("*").alias("support"),
            bit_xor(xxhash64("page", "count")).alias("class"),
        )
        .filter(col("support") >= MIN_PAGES)
    )
    kinds = collect_set("kind").over(Window.partitionBy("host", "class"))
    classes_df = vectors_df.withColumn("kinds", kinds).filter(
        array_min("kinds") < TokenKind.TEXT.value
    )
    has_container = exists("kinds", lambda kind: kind.isin(*map(int, CONTAINER_KINDS)))
    return classes_df.withColumn("has_container", has_container).drop("kinds")


def _find_template_parts(placements_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return each shape's consistently positioned tokens, with their page count, prose share, rank and reply votes."""
    exploded_df = placements_df.select("host", "shape", inline("placings"))
    counts_df = (
        exploded_df.dropna(subset="place")
        .groupBy("host", "role", "place")
        .agg(F.count("*").alias("agreeing"))
    )
    valid_df = counts_df.join(tokens_df, ["host", "role"]).filter(
        col("agreeing") >= MIN_AGREEMENT * col("support")
    )
    parts_df = exploded_df.groupBy("host", "shape", "role").agg(
        F.count("*").alias("pages"),
        F.round(avg("share"), 9).alias("share"),
        avg("rank").alias("rank"),
        F.sum("vote").alias("votes"),
    )
    valid_df = valid_df.select("host", "role", "kind", "has_container")
    return skew_join(
        parts_df, valid_df, ["host", "role"], spread_by="shape", origin=exploded_df
    )


def _assign_layouts(parts_df: DataFrame) -> DataFrame:
    """Return host, shape, pages and ``article`` for each shape with a layout. Layouts are keyed by host and article.

    A shape fits an article proposal if it made the proposal or contains all markup common to the shapes that did. A
    proposal is accepted if most of the pages that fit it also made it, which rules out wrappers around several layouts.
    Each shape is assigned to the largest layout it fits, so optional parts do not create new layouts. If it fits none,
    it falls back to the largest layout whose article element it contains.
    """
    shapes_df = parts_df.groupBy("host", "shape").agg(
        F.max("pages").alias("pages"),
        F.max(when(col("share") > 0.5, struct("rank", "role")))["role"].alias(
            "proposal"
        ),
        collect_list(when(col("kind") < TokenKind.TEXT.value, col("role"))).alias(
            "markup"
        ),
    )
    shapes_df = materialize(shapes_df)
    usage_df = shapes_df.select(
        "host",
        col("proposal").alias("article"),
        "pages",
        explode("markup").alias("role"),
    )
    usage_df = usage_df.groupBy("host", "article", "role").agg(
        F.sum("pages").alias("uses")
    )
    votes_df = shapes_df.groupBy("host", col("proposal").alias("article")).agg(
        F.sum("pages").alias("votes")
    )
    common_df = usage_df.join(votes_df, ["host", "article"]).filter(
        col("uses") >= MIN_AGREEMENT * col("votes")
    )
    proposals_df = materialize(
        common_df.groupBy("host", "article", "votes").agg(
            collect_list("role").alias("common")
        )
    )

    markup_df = shapes_df.select("host", "shape", explode("markup").alias("article"))
    candidates_df = skew_join(
        markup_df, proposals_df, ["host", "article"], spread_by="shape"
    ).join(shapes_df.drop("host"), "shape")
    has_common_markup = size(array_except("common", "markup")) == 0
    fits = col("article").eqNullSafe(col("proposal")) | has_common_markup
    candidates_df = materialize(
        candidates_df.select(
            "host", "shape", "pages", "article", "votes", fits.alias("fits")
        )
    )
    accepted_df = (
        candidates_df.filter("fits")
        .groupBy("host", "article", "votes")
        .agg(F.sum("pages").alias("fitting"))
    )
    accepted_df = accepted_df.filter(
        (col("fitting") >= MIN_PAGES) & (col("votes") > MIN_SHARE * col("fitting"))
    )
    assigned_df = _select_best_candidates(candidates_df.filter("fits"), accepted_df)
    return _select_best_candidates(
        candidates_df.filter(col("fits") | (col("article") != ROOT)), assigned_df
    )


def _select_best_candidates(
    candidates_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    candidates_df = skew_join(
        candidates_df,
        layouts_df.select("host", "article").distinct(),
        ["host", "article"],
        spread_by="shape",
    )
    best_article = F.max(struct("fits", "votes", "article"))["article"].alias("article")
    return candidates_df.groupBy("host", "shape", "pages").agg(best_article)


def _build_templates(parts_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each shape's ``article`` and ``optional`` texts, plus its layout's ``fixed`` texts and ``replies``."""
    sizes_df = layouts_df.groupBy("host", "article").agg(F.sum("pages").alias("size"))
    parts_df = parts_df.join(layouts_df.select("shape", "article"), "shape")
    agg_exprs = F.sum("pages").alias("uses"), (F.sum("votes") > 0).alias("is_reply")
    usage_df = (
        parts_df.groupBy("host", "article", "role")
        .agg(*agg_exprs)
        .join(sizes_df, ["host", "article"])
    )
    is_text = col("kind") >= TokenKind.TEXT.value
    is_frequent = col("uses") > MIN_SHARE * col("size")
    parts_df = skew_join(
        parts_df, usage_df, ["host", "article", "role"], spread_by="shape"
    )
    roles_df = parts_df.groupBy("shape").agg(
        collect_list(when(is_text & is_frequent, col("role"))).alias("fixed"),
        collect_list(
            when(is_text & ~is_frequent & col("has_container"), col("role"))
        ).alias("optional"),
        collect_list(when(col("is_reply"), col("role"))).alias("replies"),
    )
    return layouts_df.select("shape", "article").join(roles_df, "shape", "left")


def _compute_skeletons(batch: pa.RecordBatch) -> Columns:
    page_hashes = []
    outlines = []
    skeletons = []
    token_counts = []
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        skeleton = _to_skeleton(
            _promote_banner_headline(
                mark_article_candidates(tokenize_with_boilerplate(html))
            )
        )
        counts, kinds = Counter(role for role, _, _ in skeleton), {
            role: kind for role, kind, _ in skeleton
        }
        packed = np.array(skeleton, SKELETON_DTYPE)
        include_in_hash = (packed["kind"] != TokenKind.VEILED) | (
            TokenKind.OPEN_ARTICLE not in kinds.values()
        )
        page_hashes.append(
            xxhash.xxh3_64_intdigest(packed[include_in_hash].tobytes()) >> 1
        )
        outlines.append(_hash_outline(host, skeleton))
        skeletons.append(packed.tobytes())
        token_counts.append(
            [(role, kinds[role], count) for role, count in counts.items()]
        )
    return batch["host"], page_hashes, outlines, skeletons, token_counts


def _hash_outline(host: str | None, tokens: Sequence[tuple]) -> int:
    """Hash a page's host and set of markup. Every class contains markup, so this determines the page's classes."""
    markup = sorted({token[0] for token in tokens if token[1] < TokenKind.TEXT})
    return xxhash.xxh3_64_intdigest(repr((host, markup)).encode()) >> 1


def mark_article_candidates(tokens: list[Token]) -> list[Token]:
    """Return the tokens, setting the kind to VEILED for masked text that is not an article candidate.

    An ambiguous container is a candidate if it is titled, by a headline or an <article>. If the unmasked text has no
    title, all ambiguous containers are candidates, as is any other container with a headline. If the unmasked text has
    a title but no body, ambiguous containers are unmasked.
    """
    mask_kinds = {(token.veil, token.kind) for token in tokens}
    ambiguous = {token.role for token in tokens if token.is_doubtful}
    titled = {mask for mask, kind in mask_kinds if kind in TITLE_KINDS}
    candidates = {ROOT} | (ambiguous & titled)
    if ROOT not in titled:
        candidates |= ambiguous | {
            mask for mask, kind in mask_kinds if kind == TokenKind.HEADLINE
        }
    elif (ROOT, TokenKind.TEXT) not in mask_kinds:
        tokens = [
            token._replace(veil=ROOT) if token.veil in ambiguous else token
            for token in tokens
        ]
    return [
        (
            Token(t.role, TokenKind.VEILED, *t[2:])
            if t.kind in PROSE_KINDS and t.veil not in candidates
            else t
        )
        for t in tokens
    ]


def _promote_banner_headline(tokens: list[Token]) -> list[Token]:
    """Use the banner headline as the title of an untitled page. Only a template can tell if it is the site name."""
    if any(token.kind in TITLE_KINDS for token in tokens):
        return tokens
    return [
        (
            token._replace(kind=TokenKind.HEADLINE, veil=ROOT)
            if token.kind == TokenKind.BANNER
            else token
        )
        for token in tokens
    ]


def _to_skeleton(tokens: list[Token]) -> Skeleton:
    return [(token.role, token.kind, token.prose) for token in tokens]


def _compute_placements(batch: pa.RecordBatch) -> Columns:
    shapes, placements = [], []
    for host, packed, *members in zip(
        *(batch[name].to_pylist() for name in ("host", "skeleton", "roles", "class"))
    ):
        classes, skeleton = (
            dict(zip(*members)),
            np.frombuffer(packed, SKELETON_DTYPE).tolist(),
        )
        if not any(
            kind == TokenKind.OPEN_ARTICLE
            or (kind in PROSE_KINDS and role not in classes)
            for role, kind, _ in skeleton
        ):
            skeleton = [
                (role, TokenKind.TEXT if kind == TokenKind.VEILED else kind, prose)
                for role, kind, prose in skeleton
            ]
        positions, scores = find_nested_positions(skeleton, classes), score_containers(
            skeleton, fixed=classes
        )
        article = _select_best_container(scores)
        votes = compute_reply_votes(tokens_within(skeleton, article), fixed=classes)
        # Prose in a non-template element must not count towards the wrappers that enclose it.
        if article not in classes:
            scores = {role: (0.0, rank) for role, (_, rank) in scores.items()}
        shapes.append(
            xxhash.xxh3_64_intdigest(f"{host} {sorted(classes)}".encode()) >> 1
        )
        placements.append(
            [
                (role, pos, *scores.get(role, (0.0, 0)), votes.get(role, 0))
                for role, pos in positions.items()
            ]
        )
    return batch["host"], batch["outline"], shapes, placements


def find_nested_positions(
    skeleton: Skeleton, classes: dict[int, int]
) -> dict[int, int | None]:
    """Return each token's position within its class's occurrences on a page, or None if out of order or not nested."""
    tokens = [(role, kind) for role, kind, _ in skeleton if role in classes]
    class_sizes = Counter(classes[role] for role in dict(tokens))
    seen_counts = dict.fromkeys(class_sizes, 0)
    open_classes = []
    positions = {}
    for role, kind in tokens:
        class_id = classes[role]
        position = seen_counts[class_id] % class_sizes[class_id]
        seen_counts[class_id] += 1
        if position == 0:
            open_classes.append(class_id)
        # Only markup must be nested, because template text may appear in an ordinary <p>.
        is_nested = open_classes[-1] == class_id or kind >= TokenKind.TEXT
        positions[role] = (
            position
            if is_nested and positions.get(role, position) == position
            else None
        )
        if position == class_sizes[class_id] - 1:
            open_classes.remove(class_id)
    return positions


@dataclass
class _ProseStats:
    role: int
    kind: int
    prose: int = 0
    is_titled: bool = False
    containers: dict[int, int] = field(default_factory=dict)


def score_containers(
    skeleton: Skeleton, fixed: Container[int]
) -> dict[int, tuple[float, int]]:
    """Return each container's share of the page's non-template prose and its rank as an article candidate.

    Among containers with most of the prose, the outermost that is an <article> or has the headline ranks highest,
    otherwise the innermost. For sibling containers with the same role, such as comments, only the largest counts.
    """
    stack, scores = [], {}
    for role, kind, prose in skeleton:
        if kind in OPENINGS:
            stack.append(
                _ProseStats(role, kind, is_titled=kind == TokenKind.OPEN_ARTICLE)
            )
        elif kind in PROSE_KINDS and role not in fixed:
            stack[-1].prose += prose
            stack[-1].is_titled |= kind == TokenKind.HEADLINE
        elif kind == TokenKind.CLOSE:
            element = stack.pop()
            weight = element.prose + sum(element.containers.values())
            if element.kind not in CONTAINER_KINDS:
                stack[-1].prose += weight
                stack[-1].is_titled |= element.is_titled
                continue
            rank = (
                TITLED_RANK - len(stack) if element.is_titled and stack else len(stack)
            )
            scores[element.role] = max(scores.get(element.role, (0, 0)), (weight, rank))
            if stack:
                stack[-1].containers[element.role] = max(
                    weight, stack[-1].containers.get(element.role, 0)
                )
    total = max(scores[ROOT][0], 1)
    return {role: (weight / total, rank) for role, (weight, rank) in scores.items()}


def _select_best_container(scores: dict[int, tuple[float, int]]) -> int:
    return max(
        ((rank, role) for role, (share, rank) in scores.items() if share > 0.5),
        default=(0, ROOT),
    )[1]


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    outlines, skeletons, texts = [], [], []
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        tokens = mark_article_candidates(tokenize_with_boilerplate(html))
        packed = np.array(
            [(token.role, token.kind, token.prose, token.veil) for token in tokens],
            BOILERPLATE_SKELETON_DTYPE,
        )
        outlines.append(_hash_outline(host, tokens))
        skeletons.append(packed.tobytes())
        texts.append("\n".join(token.text for token in tokens))
    return batch["page_id"], batch["url"], outlines, skeletons, texts


def _extract_articles(batch: pa.RecordBatch) -> Columns:
    texts = []
    by_template = []
    column_names = ("tokens", "texts", "article", "fixed", "optional", "replies")
    for packed, joined_text, article, *role_lists in zip(
        *(batch[name].to_pylist() for name in column_names)
    ):
        unpacked = zip(
            np.frombuffer(packed, BOILERPLATE_SKELETON_DTYPE).tolist(),
            joined_text.split("\n"),
        )
        tokens = [
            Token(role, kind, text, prose, mask)
            for (role, kind, prose, mask), text in unpacked
        ]
        fixed, optional, replies = (set(roles or ()) for roles in role_lists)
        blocks = _drop_optional_blocks(
            _select_article_blocks(
                _promote_banner_headline(tokens), article, fixed, replies
            ),
            optional,
        )
        by_template.append(bool(blocks))
        if not blocks:
            blocks = _select_article_blocks(
                tokens,
                _select_best_container(
                    score_containers(_to_skeleton(tokens), fixed=())
                ),
            )
        texts.append("\n\n".join(block.text for block in blocks))
    return batch["page_id"], batch["url"], texts, by_template


def _select_article_blocks(
    tokens: list[Token],
    article: int | None,
    fixed: Container[int] = (),
    replies: Container[int] = (),
) -> list[Token]:
    """Return the article's text blocks, excluding trailing replies.

    Boilerplate masks inside the article apply, while those enclosing it are ignored. Link blocks are kept only between
    text blocks, and never if the article is the whole page.
    """
    blocks, body_end, inner_roles, reply_stack = [], 0, set(), [False]
    for token in tokens_within(tokens, article):
        if token.kind in OPENINGS:
            inner_roles.add(token.role)
            reply_stack.append(reply_stack[-1] or token.role in replies)
        elif token.kind == TokenKind.CLOSE:
            reply_stack.pop()
        elif token.role in fixed or token.veil in inner_roles:
            continue
        elif token.kind in (*PROSE_KINDS, TokenKind.VEILED):
            blocks.append(token)
            body_end = body_end if reply_stack[-1] else len(blocks)
        elif token.kind == TokenKind.MENU and blocks and article != ROOT:
            blocks.append(token)
    return (
        blocks[:body_end]
        if any(block.kind != TokenKind.HEADLINE for block in blocks[:body_end])
        else blocks
    )


def _drop_optional_blocks(blocks: list[Token], optional_roles: set[int]) -> list[Token]:
    """Drop optional template text, unless it makes up the bulk of the content, which indicates a reprinted article."""
    content_blocks = [block for block in blocks if block.role not in optional_roles]
    has_most_prose = 2 * sum(block.prose for block in content_blocks) > sum(
        block.prose for block in blocks
    )
    return (
        content_blocks
        if has_most_prose or 2 * len(content_blocks) > len(blocks)
        else blocks
    )
