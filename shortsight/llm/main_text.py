"""The main text of web pages by a tree-structured graphical model.

Each element of a page is either content or not. What an element says about itself (its tag and
names, those it stands under, the amount and share of link text) gives the odds for it alone, by a
logistic model. Potentials between parent and child say how often the two agree. Messages
are passed from the leaves up and from the root down, which gives each element's exact marginal
probability. Both parts are trained from labelled pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.example_pages import example_pages
from shortsight.llm.page_tree import Page, join_blocks, read_page

TRAINING_PAGES = 1500
MOST_FEATURES = 4000


def features(page: Page) -> list[list[str]]:
    """What each element says about itself."""
    out: list[list[str]] = []
    under: list[frozenset[str]] = []
    for element in page.elements:
        own = frozenset([f"<{element.tag}>", *element.names])
        above = under[element.parent] if element.parent >= 0 else frozenset()
        under.append(above | own)
        share = element.link_chars * 4 // element.chars if element.chars else -1
        out.append([*own, *(f"under {x}" for x in above), f"size {min(element.chars, 4000).bit_length() // 2}",
                    f"links {share}"])
    return out


def _labels(page: Page, text: str) -> list[int]:
    """1 for elements whose text is mostly in ``text``; without text, what their parent is."""
    lines = set(text.split("\n"))
    good = [0] * len(page.elements)
    total = [0] * len(page.elements)
    for block in page.blocks:
        line = " ".join("".join(t for _, t in block).split())
        for owner, piece in block:
            total[owner] += len(piece)
            good[owner] += len(piece) * (line in lines)
    for k in range(len(total) - 1, 0, -1):
        total[page.elements[k].parent] += total[k]
        good[page.elements[k].parent] += good[k]
    out: list[int] = []
    for element, a, b in zip(page.elements, good, total, strict=True):
        out.append(int(2 * a > b) if b else out[element.parent] if element.parent >= 0 else 0)
    return out


class PageModel:
    """Weights of the features, and log potentials by the labels of parent and child."""

    def __init__(self, weights: dict[str, float], bias: float, pairs: list[list[float]]):
        self.weights, self.bias, self.pairs = weights, bias, pairs

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, given the whole page."""
        elements, pairs = page.elements, self.pairs
        own = [self.bias + sum(map(self.weights.get, f, [0.0] * len(f))) for f in features(page)]

        def passed(odds: float, down: bool) -> float:
            """The log odds that an element with these log odds sends to a neighbour."""
            yes, no = (odds, 0.0) if odds < 0 else (0.0, -odds)
            yes, no = math.exp(yes), math.exp(no)
            if down:
                return math.log((pairs[1][1] * yes + pairs[0][1] * no) / (pairs[1][0] * yes + pairs[0][0] * no))
            return math.log((pairs[1][1] * yes + pairs[1][0] * no) / (pairs[0][1] * yes + pairs[0][0] * no))

        up = [0.0] * len(own)
        belief = own[:]
        for k in range(len(own) - 1, 0, -1):  # children come after their parents
            up[k] = passed(belief[k], down=False)
            belief[elements[k].parent] += up[k]
        for k in range(1, len(own)):
            belief[k] += passed(belief[elements[k].parent] - up[k], down=True)
        return [1 / (1 + math.exp(-max(-500.0, b))) for b in belief]

    def main_text(self, html: str) -> str:
        page = read_page(html)
        return join_blocks(page, [p >= 0.5 for p in self.marginals(page)])


def train(pages: DataFrame) -> PageModel:
    """A model of labelled pages: html and text, the lines of the main text."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said, labels, above = [], [], []
            for html, text in zip(*(batch.column(c).to_pylist() for c in ("html", "text")), strict=True):
                page = read_page(html or "")
                own = _labels(page, text or "")
                said += features(page)
                labels += own
                above += [own[e.parent] if e.parent >= 0 else None for e in page.elements]
            yield pa.RecordBatch.from_arrays(
                [pa.array(said, pa.list_(pa.string())), pa.array(labels, pa.int32()),
                 pa.array(above, pa.int32())], ["said", "label", "above"])

    rows = store(pages.mapInArrow(elements, "said array<string>, label int, above int"), "pages")
    vocabulary = CountVectorizer(inputCol="said", outputCol="features", binary=True, minDF=5.0,
                                 vocabSize=MOST_FEATURES).fit(rows)
    fitted = LogisticRegression(labelCol="label", regParam=0.002, maxIter=60).fit(vocabulary.transform(rows))
    counts = {(r.above, r.label): r["count"] for r in
              rows.where("above is not null").groupBy("above", "label").count().collect()}
    total = sum(counts.values()) + 4
    share = [(sum(n for (_, c), n in counts.items() if c == label) + 2) / total for label in (0, 1)]
    pairs = []
    for parent in (0, 1):
        n = [counts.get((parent, child), 0) + 1 for child in (0, 1)]
        # The logistic model knows how common content is, so the potentials leave that out.
        pairs.append([x / sum(n) / share[child] for child, x in enumerate(n)])
    return PageModel(dict(zip(vocabulary.vocabulary, fitted.coefficients.toArray().tolist(), strict=True)),
                     fitted.intercept, pairs)


def main_text(html: Column, model: PageModel) -> Column:
    """The main text of an HTML column; empty for pages without one, NULL and empty pages."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([model.main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    model = train(example_pages(spark, TRAINING_PAGES))
    return read_table(spark, source_dir, "pages").select(
        "page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
