"""Extract the main article text from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Articles have many characters
per tag and few links; menus and teasers are the opposite. The element with the highest sum of child densities
contains the article, and the minimum density on the path from the body to that element is the threshold for
including additional content.

Density alone can't distinguish an article from a long notice or comment, so boilerplate text counts as link text.
Tag and class/id heuristics never remove content on their own: an element must also be below the density threshold.
Ancestors of the headline are never boilerplate, and within the article container a weak class/id hint only applies
to low-density blocks. Pages are processed independently, so the job needs no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, pandas_udf

from scoutline.llm.common import limit_arrow_batch_bytes

# HTML tags, grouped by their role in extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body center div form main section td".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | set("blockquote dl ol p pre ul".split())
BLOCK_TAGS = (
    BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | TEXT_BLOCK_TAGS
    | set(
        "address caption dd details dt fieldset figcaption figure header hr li summary table th tr".split()
    )
)
# Some end tags are optional. Maps a start tag to (open tags it closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], ["table"]),
}
# ARIA roles, and first or last words of class names and ids, that indicate boilerplate.
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Generic layout words. A boilerplate word combined only with these is an explicit match rather than a weak hint.
LAYOUT_WORDS = set(
    """area articles bar block bottom box buttons container item left links list main posts right section site slot
    top unit wrap wrapper""".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Include an additional container if its density sum is at least this fraction of the maximum.
EXTRA_SUBTREE_RATIO = 0.5
# Minimum number of links for a low-density block to count as a link list.
MIN_LIST_LINKS = 3
# Besides its headline, an article container needs a paragraph or at least this many characters.
MIN_ARTICLE_CHARS = 200
DOMINANT_SHARE = 0.8


class Element:
    """A DOM node with counts aggregated over its subtree."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []
        self.article = self if tag == "article" else parent and parent.article
        self.is_link = tag == "a" and "href" in attributes
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.is_unseen = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
            or bool(parent and parent.is_unseen)
        )
        self.is_declared, self.is_hinted = (
            self._read_names() if tag in BLOCK_TAGS - HEADING_TAGS else (False, False)
        )
        self.is_furniture = False
        self.own_chars = self.prose_chars = self.paragraphs = self.subheadings = (
            self.links
        ) = 0
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0

    def _read_names(self) -> tuple[bool, bool]:
        """Return boilerplate flags: (explicit match on tag, role, class or id; at least a hint in class or id)."""
        keywords = BOILERPLATE_WORDS if self.article else BOILERPLATE_WORDS | {"header"}
        names = f"{self.attributes.get('class', '')} {self.attributes.get('id', '')}".split()
        tokenized = [
            [word.lower() for word in NAME_WORD.findall(name)] for name in names
        ]
        tokenized = [
            words
            for words in tokenized
            if words and words[0] not in ("has", "no", "with")
        ]
        hints = [
            words
            for words in tokenized
            if words[0] in keywords or words[-1] in keywords
        ]
        matches_name = any(
            all(word in keywords or word in LAYOUT_WORDS for word in words)
            for words in hints
        )
        matches_tag = (
            self.tag in BOILERPLATE_TAGS or self.tag == "header" and not self.article
        )
        return matches_tag or matches_name or self.attributes.get(
            "role"
        ) in BOILERPLATE_ROLES, bool(hints)

    def children(self) -> list["Element"]:
        return [node for node in self.content if not isinstance(node, str)]

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def shape(self) -> tuple:
        return (
            self.tag,
            self.attributes.get("class"),
            tuple(child.tag for child in self.children()),
        )


class PageParser(HTMLParser):
    """Collect a page's visible elements in document order, handling unclosed tags much as a browser does."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self.open = self.elements[:]
        self.depths = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.close_innermost(
                ["p"], unless_inside=["button", "noscript", "object", "template"]
            )
        if tag in IMPLIED_END_TAGS:
            self.close_innermost(*IMPLIED_END_TAGS[tag])
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.open[-1]
        )
        if not element.is_unseen:
            element.parent.content.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag):
        self.close_innermost([tag], unless_inside=[])

    def handle_data(self, data):
        if not self.open[-1].is_unseen:
            self.open[-1].content.append(data)

    def parse_marked_section(self, start, report=True):
        """Parse ``<![...>`` as a comment, as browsers do. The base class can raise an error on it."""
        return self.parse_bogus_comment(start)

    def close_innermost(self, tags: list[str], unless_inside: list[str]) -> None:
        depth = max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )
        if depth and not any(
            self.depths[tag] and self.depths[tag][-1] > depth for tag in unless_inside
        ):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()


def composite_density(element: Element, page_link_ratio: float) -> float:
    """Return characters per tag, weighted by the element's inverse ratios of link characters and link tags."""
    chars = element.chars
    link_chars = element.link_chars
    tags = max(element.tags, 1)
    if chars == link_chars:
        return 0.0
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(element.link_tags, 1)
    link_weight = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    # Clamping and adding 1 keep the logarithm defined on pages without links, and positive for short texts.
    return (
        chars
        / tags
        * math.log(1 + inverse_link_ratio, math.log(max(link_weight, 1) + math.e))
    )


def find_headline(elements: list[Element]) -> Element | None:
    """Return the first heading of the highest rank outside explicit boilerplate.

    Some sites wrap the whole page in a form, or name the main column like a sidebar. A heading in such a container
    is used as a fallback if the container is a form, or if there is no non-link text outside the boilerplate.
    """
    in_landmark = set()
    in_boilerplate = set()
    in_non_form_boilerplate = set()
    has_content_text = False
    for element in elements:
        if (
            element.parent in in_landmark
            or element.is_declared
            and element.tag in ("aside", "footer", "header", "nav")
        ):
            in_landmark.add(element)
        if (
            element.parent in in_non_form_boilerplate
            or element.is_declared
            and element.tag != "form"
        ):
            in_non_form_boilerplate.add(element)
        if element.parent in in_boilerplate or element.is_declared:
            in_boilerplate.add(element)
        else:
            has_content_text |= element.own_chars > 0 and not element.in_link
    excluded = in_non_form_boilerplate if has_content_text else in_landmark
    headings = [
        element for element in elements if element.tag in HEADING_TAGS and element.chars
    ]
    headings = [heading for heading in headings if heading not in excluded]
    return min(
        headings,
        key=lambda heading: (heading in in_boilerplate, heading.tag),
        default=None,
    )


def find_article_container(headline: Element | None, body: Element) -> Element:
    """Return the headline's enclosing ``<article>``, falling back to its nearest container with prose, or the body."""
    if headline is None:
        return body
    containers = (
        element for element in headline.path() if element.tag in CONTAINER_TAGS
    )
    with_prose = (
        element
        for element in containers
        if element.paragraphs or element.prose_chars >= MIN_ARTICLE_CHARS
    )
    return headline.article or next(with_prose, body)


def find_comment_elements(parent: Element, article: Element) -> list[Element]:
    """Return children that look like comments: repeated structure, no subheadings, and not the article's class."""
    blocks = [
        child
        for child in parent.children()
        if child.tag in ("article", "div", "li") and not child.subheadings
    ]
    article_class = article.attributes.get("class", article)
    blocks = [
        block
        for block in blocks
        if block is not article and block.attributes.get("class") != article_class
    ]
    shape_counts = Counter(block.shape() for block in blocks)
    return [
        block
        for block in blocks
        if shape_counts[block.shape()] >= (2 if article.tag == "article" else 3)
    ]


def mark_boilerplate(elements: list[Element]) -> Element | None:
    """Flag boilerplate, which is scored as link text, and return the headline. Parents must precede children."""
    for element in reversed(elements):
        element.own_chars = sum(
            len(" ".join(node.split()))
            for node in element.content
            if isinstance(node, str)
        )
        element.chars += element.own_chars
        element.prose_chars += element.own_chars * (not element.in_link)
        element.paragraphs += element.tag == "p" and element.prose_chars > 0
        if parent := element.parent:
            parent.chars += element.chars
            parent.links += element.links + element.is_link
            parent.subheadings += element.subheadings + (
                element.tag in ("h1", "h2", "h3")
            )
            if not element.is_declared and element.tag not in HEADING_TAGS:
                parent.prose_chars += element.prose_chars
                parent.paragraphs += element.paragraphs

    headline = find_headline(elements)
    article = find_article_container(headline, elements[0])
    exempt = set(headline.path() if headline else ())
    in_article = {article}
    comments = set()
    if headline is None:
        exempt = {
            element
            for element in elements
            if element.tag == "form" and element.paragraphs > 1
        }
    for element in elements:
        if element.parent in in_article:
            in_article.add(element)
        is_outside_article = element not in in_article
        is_candidate = (
            element.is_declared
            or is_outside_article
            and (element.is_hinted or element in comments)
        )
        is_candidate = is_candidate or bool(
            element.parent and element.parent.is_furniture
        )
        element.is_furniture = is_candidate and element not in exempt
        if is_outside_article and not element.is_furniture:
            child_comments = find_comment_elements(element, article)
            comments.update(child_comments)
            # A container that consists mostly of comments is boilerplate too.
            is_thread = (
                sum(comment.chars for comment in child_comments)
                > DOMINANT_SHARE * element.chars
            )
            element.is_furniture = is_thread and element not in exempt
    return headline


def compute_densities(elements: list[Element]) -> None:
    """Compute each element's link and tag counts, density and sum of child densities in place."""
    for element in reversed(elements):
        counts_as_link = element.in_link or element.is_furniture
        element.link_chars += element.own_chars * counts_as_link
        if parent := element.parent:
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + counts_as_link

    body = elements[0]
    for element in elements:
        element.density = composite_density(
            element, body.link_chars / max(body.chars, 1)
        )
    for element in elements:
        # Direct text nodes count as children too, with a proportional share of the element's density.
        children, own_text_ratio = element.children(), element.own_chars / max(
            element.chars, 1
        )
        own_lines = 1 + sum(child.tag == "br" for child in children)
        element.density_sum = (
            sum(child.density for child in children)
            + element.density * own_text_ratio * own_lines
        )


def select_article(
    elements: list[Element], headline: Element | None
) -> tuple[set[Element], float]:
    """Return the roots of the article's subtrees and the minimum density on the path to the densest container."""
    containers = [element for element in elements if element.tag in CONTAINER_TAGS]
    densest = max(containers, key=lambda element: element.density_sum)
    if not densest.density_sum:
        return set(), 0.0
    densest_path = set(densest.path())
    threshold = min(element.density for element in densest_path)

    primary = densest.article or densest
    selected, reachable = {primary}, {elements[0]}
    if headline and headline.parent is primary.parent and primary.tag != "article":
        selected.add(headline)
    for element in elements[1:]:
        if element.parent not in reachable or element.density < threshold:
            continue
        reachable.add(element)
        is_sibling = element.parent is primary.parent and primary.tag != "article"
        if element.tag in CONTAINER_TAGS and element not in densest_path:
            matches_attrs = (
                is_sibling
                and "class" in primary.attributes
                and element.attributes == primary.attributes
            )
            if (
                matches_attrs
                or not densest.article
                and element.density_sum >= EXTRA_SUBTREE_RATIO * densest.density_sum
            ):
                selected.add(element)
        elif (
            is_sibling
            and element.tag in TEXT_BLOCK_TAGS
            and element.parent.tag != "body"
        ):
            selected.add(element)
    return selected, threshold


def is_noise(element: Element, threshold: float) -> bool:
    """Return whether an element should be pruned from the article's subtree.

    Its density must be below the threshold. Headings, short paragraphs and single links have low density too, so it
    must also be boilerplate, a link list, or a block without paragraphs whose class or id hints at boilerplate.
    """
    if element.density >= threshold:
        return False
    is_link_list = (
        element.tag in ("div", "ol", "section", "ul")
        and element.links >= MIN_LIST_LINKS
    )
    is_link_list = (
        is_link_list
        and element.link_chars > DOMINANT_SHARE * element.chars
        and not element.paragraphs
    )
    return (
        element.is_furniture
        or is_link_list
        or element.is_hinted
        and not element.paragraphs
    )


def parse_page_with_densities(html: str | None) -> tuple[list[Element], Element | None]:
    """Return a page's visible elements in document order, with densities computed, and its headline."""
    parser = PageParser()
    parser.feed(LONG_CHAR_REFERENCE.sub(r"&#\1", html or "").removeprefix("\ufeff"))
    parser.close()
    headline = mark_boilerplate(parser.elements)
    compute_densities(parser.elements)
    return parser.elements, headline


def main_text(html: str | None) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace normalized."""
    elements, headline = parse_page_with_densities(html)
    selected, threshold = select_article(elements, headline)

    blocks, stack = [[]], [(elements[0], False)]
    while stack:
        node, in_article = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node if in_article else "")
        else:
            if node.tag in BLOCK_TAGS or node.tag == "br":
                blocks.append([])
                stack.append((None, False))
            if not (in_article and is_noise(node, threshold)):
                stack.extend(
                    (child, in_article or node in selected)
                    for child in reversed(node.content)
                )
    return "\n".join(
        line for block in blocks if (line := " ".join("".join(block).split()))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html`` as ``text``, with its length in code points as ``n_chars``.

    Null or empty HTML and boilerplate-only pages produce an empty string. HTML may be malformed or nested to any
    depth. Ties in density sum go to the earlier element. Duplicate rows are preserved, and existing ``text`` and
    ``n_chars`` columns are replaced. Empty input returns an empty DataFrame. Each task holds one DOM tree in memory
    at a time, using about 1 KB per element plus the text.
    """
    limit_arrow_batch_bytes(pages.sparkSession)

    @pandas_udf("string")
    def main_text_udf(markup: pd.Series) -> pd.Series:
        return markup.map(main_text)

    return pages.withColumn("text", main_text_udf("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of every page, without menus, notices, ads and comments."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
