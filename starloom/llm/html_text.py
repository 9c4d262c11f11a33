"""Extract the main text of web pages by text-to-tag ratio (Weninger, Hsu and Han, "CETR", 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, then thresholded to classify the
line as dense or sparse. The dense lines locate the article region, which runs from the headline to
the last related dense block. The whole region is extracted so that headings and one-word
paragraphs are preserved.
Elements marked up as boilerplate, such as `nav` or `class="comments"`, are excluded, as are
reader comments that can only be detected by their structure.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.html_lines import HEADINGS, Block, Line, Page, parse_page
from starloom.llm.rows import with_struct_fields
from starloom.llm.tasks import applied, to_utf8_bytes

# A line that is mostly link text is treated as a menu entry, unless its block has one of these tags.
_LINK_DENSITY_THRESHOLD = 2 / 3
_LINK_TOLERANT_TAGS = HEADINGS | {"blockquote", "p", "pre"}
# Maximum number of lines, such as a byline and a lead, between a headline and a block it boosts.
# Only used to locate the article; it does not limit the article's extent.
_HEADLINE_GAP = 4
# A notice or comment must be this many times longer than the text below a headline to outrank it.
_HEADLINE_FACTOR = 8
# Maximum length of the author and date line above a reader comment.
_SIGNATURE_CHARS = 80
_DIGITS = re.compile("[0-9]+")


def extract_main_text(pages_df: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the main text of each row's `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space in document order. Null, empty and boilerplate-only pages yield an empty string.
    Malformed HTML is parsed on a best-effort basis, invalid UTF-8 is replaced with U+FFFD, and
    duplicate rows yield identical text. `sigma` is the smoothing width in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract(html: bytes) -> tuple[str]:
        return (extract_page_text(html.decode("utf-8-sig", errors="replace"), sigma),)

    return with_struct_fields(
        pages_df, applied(extract, "text string", to_utf8_bytes(F.col("html")))
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    lines, blocks, _ = page = parse_page(html)
    if not lines:
        return ""
    char_counts = np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
    usable = _usable_line_mask(lines, blocks, char_counts)
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    ratios = np.log1p(char_counts * usable / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios, sigma) * (ratios > 0)
    if not smoothed.any():
        return ""
    dense = smoothed >= cluster_threshold(smoothed)
    return " ".join(
        lines[i].text for i in _select_article_lines(page, char_counts, usable, dense)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[radius:-radius]
    return np.convolve(values, kernel)[radius:-radius] / weights


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _coverage_mask(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _contains_any_line(block: Block, line_indices: Sequence[int]) -> bool:
    return bisect_left(line_indices, block.first) < bisect_left(line_indices, block.end)


def _self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _usable_line_mask(
    lines: Sequence[Line], blocks: Sequence[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the lines that may be content, based on their markup."""
    headlines = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
    landmarks = [
        block
        for block in blocks
        if (block.tag == "main" and block.end > block.first)
        or (block.tag == "article" and _contains_any_line(block, headlines))
    ]
    # Treat the article's ancestors as wrappers regardless of tag or class, e.g. a page-wide form.
    wrappers = set(landmarks)
    for block in reversed(blocks):
        if block in wrappers:
            wrappers.add(block.parent)
    char_offsets = np.append(0, char_counts.cumsum())

    def is_wrapper(block: Block) -> bool:
        if (char_offsets[block.end] - char_offsets[block.first]) * 2 > char_offsets[-1]:
            return block in wrappers or _contains_any_line(block, headlines)
        return block in wrappers and len(headlines) <= 1

    usable = ~_coverage_mask(
        (b for b in blocks if b.furniture and not is_wrapper(b)), len(lines)
    )
    usable &= [
        line.link_chars <= _LINK_DENSITY_THRESHOLD * len(line.text)
        or line.block.tag in _LINK_TOLERANT_TAGS
        for line in lines
    ]
    in_landmark = usable & _coverage_mask(landmarks, len(lines))
    usable = in_landmark if in_landmark.any() else usable
    usable &= ~_coverage_mask(_find_comment_blocks(lines, blocks, usable), len(lines))
    return usable & ~_coverage_mask(
        _find_residual_boilerplate(lines, blocks, usable), len(lines)
    )


def _find_comment_blocks(
    lines: Sequence[Line], blocks: Sequence[Block], usable: np.ndarray
) -> Iterator[Block]:
    """Yield structurally similar blocks after the article's start that all begin with an author link.

    If only headings precede them, as in a forum thread, they are treated as content instead.
    """
    block_groups = defaultdict(list)
    for block in blocks:
        if block.tag in ("article", "div") and block.end > block.first:
            block_groups[block.parent.container, block.path].append(block)
    indices = np.flatnonzero(usable).tolist()
    headlines = [i for i in indices if lines[i].block.tag == "h1"]
    after_headline = (
        indices[bisect_left(indices, headlines[-1]) :] if headlines else indices
    )
    start = next(
        (i for i in after_headline if lines[i].block.tag not in HEADINGS), len(lines)
    )

    def is_comment(block: Block) -> bool:
        first_line = lines[block.first]
        has_byline = first_line.links_out and len(first_line.text) <= _SIGNATURE_CHARS
        return (
            has_byline
            and first_line.block.tag not in HEADINGS
            and start < block.first < block.end - 1
        )

    for group in block_groups.values():
        if len(group) > 1 and all(map(is_comment, group)):
            yield from group


def _find_residual_boilerplate(
    lines: Sequence[Line], blocks: Sequence[Block], usable: np.ndarray
) -> Iterator[Block]:
    """Yield boilerplate blocks that follow body text and retain only a heading, e.g. "Read more"."""
    is_heading = np.array([line.block.tag in HEADINGS for line in lines])
    usable_cumsum, prose_cumsum = (
        np.append(0, mask.cumsum()) for mask in (usable, usable & ~is_heading)
    )
    for block in blocks:
        if (
            block.end - block.first > 1
            and usable_cumsum[block.end] == usable_cumsum[block.first + 1]
        ):
            if prose_cumsum[block.first] and lines[
                block.first
            ].block.tag in HEADINGS - {"h1"}:
                yield block


def _score_headlines(page: Page, usable: np.ndarray) -> dict[int, int]:
    """Map each candidate headline's line index to the boost factor for the text below it.

    A heading scores higher if it is an `h1` or makes up at least half of the page title. It is
    penalised if it appears just above the first menu, where it is likely to be the site name.
    """
    lines, factors = page.lines, {}
    for i in np.flatnonzero(usable).tolist():
        text, tag = lines[i].text, lines[i].block.tag
        in_title = (
            tag in HEADINGS and len(text) * 2 >= len(page.title) and text in page.title
        )
        if n_signals := in_title + (tag == "h1"):
            factors[i] = _HEADLINE_FACTOR**n_signals
    is_menu_entry = [
        line.links_out and not is_usable for line, is_usable in zip(lines, usable)
    ]
    menu_start = next(
        (i for i, pair in enumerate(pairwise(is_menu_entry)) if all(pair)), 0
    )
    if any(
        line.block.tag in HEADINGS
        for line in compress(lines[menu_start:], usable[menu_start:])
    ):
        filtered_factors = {
            i: factor for i, factor in factors.items() if not 0 < menu_start - i <= 2
        }
        return filtered_factors or dict.fromkeys(factors, 1)
    return factors


def _find_core_block(
    lines: Sequence[Line],
    usable: np.ndarray,
    weights: Counter[Block],
    headline_factors: dict[int, int],
) -> Block:
    """Return the block with the most dense text, boosting text that follows a headline.

    The first line below a headline may be an entire short article. It may also be a byline or a
    lead, so a multi-paragraph block that starts shortly after it is boosted as well.
    """
    indices = np.flatnonzero(usable).tolist()
    scores = Counter(weights)
    prose_lines = (
        line for line in compress(lines, usable) if line.block.tag not in HEADINGS
    )
    paragraph_counts = Counter(line.block.container for line in prose_lines)
    for i, factor in headline_factors.items():
        headline_container = lines[i].block.container
        next_pos = bisect_left(indices, i + 1)
        for gap, j in enumerate(indices[next_pos : next_pos + _HEADLINE_GAP + 1]):
            block = lines[j].block.container
            intro_chars = len(lines[i].text) + len(lines[j].text) if j == i + 1 else 0
            if (
                not gap
                or paragraph_counts[block] > 1
                or block.parent is headline_container
            ):
                scores[block] = max(
                    scores[block], factor * max(weights[block], intro_chars)
                )
    return max(scores, key=scores.get)


def _find_peer_blocks(
    core: Block, dense_blocks: Iterable[Block], headlines: Sequence[int]
) -> set[Block]:
    """Return `core` and similar sections. Under a shared headline, their classes may be numbered."""
    # Structural matches between blocks without classes are coincidental.
    if (
        not core.classes
        and core.tag != "section"
        and _contains_any_line(core, headlines)
    ):
        return {core}
    ancestor = next(
        (
            block
            for block in _self_and_ancestors(core.parent)
            if _contains_any_line(block, headlines)
        ),
        None,
    )
    ignore_digits = (
        ancestor
        and ancestor.first in headlines
        and not _contains_any_line(core, headlines)
    )

    def get_match_key(block: Block) -> tuple:
        return block.parent, block.tag, _DIGITS.sub("", block.classes)

    def is_peer(block: Block) -> bool:
        if ancestor and not ancestor.first <= block.first < ancestor.end:
            return False
        return block.path == core.path or bool(
            ignore_digits and get_match_key(block) == get_match_key(core)
        )

    return {core, *filter(is_peer, dense_blocks)}


def _find_article_block(
    core: Block,
    peers: set[Block],
    prose_containers: set[Block],
    headlines: Sequence[int],
) -> Block:
    """Return the article block: the smallest block spanning all `peers`, or one of its ancestors."""
    first = min(block.first for block in peers)
    end = max(block.end for block in peers)
    innermost, *ancestors = (
        b for b in _self_and_ancestors(core) if b.first <= first and b.end >= end
    )
    candidates = [block for block in (innermost, *ancestors) if block.tag == "article"]
    ancestors = [block for block in ancestors if block.tag not in ("html", "body")]
    if innermost.tag in ("td", "th", "tr", "tbody", "table"):
        # Data tables are nested in a prose container, whereas layout tables are not.
        candidates += [block for block in ancestors if block in prose_containers]
    if not _contains_any_line(innermost, headlines):
        # Callout boxes are also nested in prose, and a single line below a headline may be a byline.
        candidates += [
            block
            for block in ancestors
            if block in prose_containers and _contains_any_line(block, headlines)
        ]
        candidates += [
            block
            for block in ancestors[:1]
            if end - first == 1 and block.first in headlines
        ]
    return candidates[0] if candidates else innermost


def _select_article_lines(
    page: Page, char_counts: np.ndarray, usable: np.ndarray, dense: np.ndarray
) -> list[int]:
    """Return usable line indices for the core block, its peers and other text under their headline."""
    lines = page.lines
    weights: Counter[Block] = Counter()
    for i in np.flatnonzero(dense):
        weights[lines[i].block.container] += char_counts[i]
    factors = _score_headlines(page, usable)
    core = _find_core_block(lines, usable, weights, factors)
    headlines = list(factors)
    peers = _find_peer_blocks(core, weights, headlines)
    paragraphs = (
        line.block for line in compress(lines, dense) if line.block.tag not in HEADINGS
    )
    article = _find_article_block(
        core, peers, {block.container for block in paragraphs}, headlines
    )

    body_indices = [i for i in range(article.first, article.end) if usable[i]]
    if article.tag in ("html", "body"):
        body_indices = [
            i for i in body_indices if dense[i] or lines[i].block.container in peers
        ]
    boosted_headlines = [i for i in headlines if factors[i] > 1]
    if _contains_any_line(article, headlines) or article.tag in ("html", "body"):
        headline_idx = next(
            (i for i in boosted_headlines if article.first <= i < article.end),
            body_indices[0],
        )
    else:
        headline_idx = _find_headline(
            lines, usable, {i: factors[i] for i in headlines if char_counts[i]}, article
        )
    enclosing_blocks = [
        block for block in _self_and_ancestors(article) if block.first <= headline_idx
    ]
    content_root = next(
        (block for block in enclosing_blocks if block.tag in ("article", "main")),
        enclosing_blocks[0],
    )
    start = min(
        [
            headline_idx,
            *_find_start_candidates(
                lines, usable, dense, boosted_headlines, content_root, headline_idx
            ),
        ]
    )
    end = max(
        [
            article.first,
            *(
                block.end
                for block in _find_continuation_blocks(
                    page, dense, content_root, headline_idx
                )
            ),
        ]
    )
    return sorted({*body_indices, *(i for i in range(start, end) if usable[i])})


def _find_headline(
    lines: Sequence[Line],
    usable: np.ndarray,
    headline_factors: dict[int, int],
    body: Block,
) -> int:
    """Return the index of the headline at any distance above `body`, defaulting to `body.first`.

    If there is no headline, or a menu separates it from the body, fall back to any heading that
    directly precedes the body or starts one of its ancestors.
    """

    def has_menu_between(first: int, end: int) -> bool:
        return any(lines[i].links_out and not usable[i] for i in range(first, end))

    # Skip blocks that start on the page's first line, as they are not part of the article.
    candidates = {
        body.first - 1,
        *(block.first for block in _self_and_ancestors(body) if block.first),
    }
    preceding = sorted(i for i in candidates if 0 <= i < body.first and usable[i])
    nearby_headings = [i for i in preceding if lines[i].block.tag in HEADINGS]
    starts_with_heading = lines[body.first].block.tag in HEADINGS
    if prior_headlines := [i for i in headline_factors if i < body.first]:
        # If another heading follows the menu, the one above the menu is the site name.
        start = prior_headlines[-1]
        alternatives = nearby_headings or (
            [body.first] if starts_with_heading and not preceding else []
        )
        is_nearby_headline = start in nearby_headings and headline_factors[start] > 1
        if is_nearby_headline or not (
            alternatives and has_menu_between(start, alternatives[-1])
        ):
            return start
    if starts_with_heading:
        nearby_headings = [
            i
            for i in nearby_headings
            if lines[i].block.tag < lines[body.first].block.tag
        ]
        nearby_headings = [
            i for i in nearby_headings if not has_menu_between(i, body.first)
        ]
    return nearby_headings[-1] if nearby_headings else body.first


def _find_start_candidates(
    lines: Sequence[Line],
    usable: np.ndarray,
    dense: np.ndarray,
    headlines: Sequence[int],
    content_root: Block,
    headline_idx: int,
) -> list[int]:
    """Return possible article starts in `content_root`, in case `headline_idx` only starts a section."""
    root_headlines = [
        i for i in headlines if content_root.first <= i < content_root.end
    ]
    if content_root.tag != "main":
        return [
            i
            for i in root_headlines
            if lines[i].block.container is lines[headline_idx].block.container
        ]
    preceding = (i for i in range(content_root.first, headline_idx) if usable[i])
    return root_headlines or [
        i for i in preceding if dense[i] or lines[i].block.tag in HEADINGS
    ]


def _find_continuation_blocks(
    page: Page, dense: np.ndarray, content_root: Block, headline_idx: int
) -> Iterator[Block]:
    """Yield the dense blocks that continue the article after `headline_idx`, regardless of class.

    Search `content_root`, which encloses the headline and the core block. Unless it is marked up
    as the article or main content, it may hold only the introduction, so subsequent
    multi-paragraph blocks are included too.
    """
    lines = page.lines
    indices = np.flatnonzero(dense).tolist()
    indices = [
        i for i in indices if i >= headline_idx and lines[i].block.tag not in HEADINGS
    ]

    def count_paragraphs(block: Block) -> int:
        return bisect_left(indices, block.end) - bisect_left(indices, block.first)

    # A single bare trailing line that shares only the page root with the headline is a site notice.
    only_shares_page_root = (
        content_root.tag in ("html", "body")
        and lines[headline_idx].block.container is not content_root
    )
    for block in {lines[i].block for i in indices if i < content_root.end}:
        if (
            not only_shares_page_root
            or block is not block.container
            or count_paragraphs(block) > 1
        ):
            yield block if block.container.tag in ("html", "body") else block.container
    if content_root.tag not in ("article", "main", "td", "th"):
        larger_ancestors = (
            block
            for block in _self_and_ancestors(content_root)
            if count_paragraphs(block) > count_paragraphs(content_root)
        )
        if ancestor := next(larger_ancestors, None):
            following_blocks = (
                lines[i].block for i in indices if content_root.end <= i < ancestor.end
            )
            direct_paragraphs = [
                block for block in following_blocks if block.container is ancestor
            ]
            yield from direct_paragraphs if len(direct_paragraphs) > 1 else ()
            following_children = (
                b
                for b in page.blocks
                if b.parent is ancestor and b.first >= content_root.end
            )
            yield from (
                block for block in following_children if count_paragraphs(block) > 1
            )
