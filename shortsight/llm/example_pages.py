"""Made-up labelled pages: common layouts around random text, with the article as label."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an be cor da el fi gor hu in jo ka lem mi no or pa qua re so ti un ve wi ya zo".split()
_ARTICLE = ["article", "main", "article class=post", "div class=content", "div id=main-content",
            "div class='entry-content'", "div class=article-body", "section class=story",
            "div class=post", "div itemprop=articleBody", "div id=article", "div class=text"]
_MENUS = ["nav", "ul class=menu", "div id=nav", "div class=navigation", "div class=breadcrumbs",
          "div class=navbar", "ul class=pagination", "div class=tags", "div role=navigation"]
_ASIDE = ["aside", "div class=sidebar", "div class=ad", "div class=ads", "div class='advert banner'",
          "div class=sponsored", "div class=promo", "div id=cookie-notice", "div class=notice",
          "div class=related", "div class=share", "div class=newsletter", "div class=widget",
          "div class=popup", "div class=consent", "div class=social", "div class=alert",
          "div class=subscribe", "div class=advertisement", "div role=complementary"]
_ENDS = ["footer", "div class=footer", "div id=footer", "div class=copyright", "div role=contentinfo",
         "div class=bottom", "div id=page-bottom", "div class=legal", "div id=colophon", "p class=copyright"]
_HEADS = ["header", "div class=header", "div id=header", "div class=masthead", "div role=banner"]
_COMMENTS = ["section class=comments", "div id=comments", "div class=comment-list", "ol class=comments",
             "div class=discussion", "div id=disqus-thread", "div class=replies", "div class=responses",
             "div class=reactions", "ul class=reactions", "div class=feedback", "div id=reader-comments"]


def example_page(seed: int) -> tuple[str, str]:
    """The HTML of one page and its article's text."""
    own = random.Random(seed)
    article: list[str] = []

    def words(low: int, high: int) -> str:
        out = " ".join("".join(own.choices(_SYLLABLES, k=own.randint(1, 4)))
                       for _ in range(own.randint(low, high)))
        return out[0].upper() + out[1:] + own.choice([".", ".", "", "!"])

    def wrap(kind: str, inside: str) -> str:
        return f"<{kind}>{inside}</{kind.split()[0]}>"

    def menu(kind: str) -> str:
        items = [f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(own.randint(3, 9))]
        return wrap(kind, "".join(items) if kind.startswith("ul") else f"<ul>{''.join(items)}</ul>")

    def note(kind: str) -> str:
        parts = [own.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>", "<a href=x>{}</a>"]).format(
            words(2, 30)) for _ in range(own.randint(1, 3))]
        return wrap(kind, "".join(parts))

    def line(tag: str, low: int, high: int) -> str:
        text = words(low, high)
        article.append(text)
        if own.random() < 0.3:
            first, _, rest = text.partition(" ")
            text = own.choice(["<b>{}</b> {}", "<a href=y>{}</a> {}", "<em>{}</em> {}"]).format(first, rest)
        return f"<{tag}>{text}</{tag}>"

    body = [line("h1", 3, 12)]
    for _ in range(own.randint(1, 12)):
        pick = own.random()
        if pick < 0.75:
            body.append(line("p", 1, 90))
        elif pick < 0.83:
            body.append(line(own.choice(["h2", "h3"]), 2, 8))
        elif pick < 0.89:
            body.append(wrap(own.choice(["ul", "ol"]), "".join(line("li", 2, 20) for _ in range(3))))
        elif pick < 0.93:
            body.append(wrap("blockquote", line("p", 5, 40)))
        else:
            body.append(note(own.choice(_ASIDE)))
    main = wrap(own.choice(_ARTICLE), "".join(body))
    form = wrap(own.choice(["form", "form class=search", "form id=login"]),
                f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>")
    before = [note(own.choice(_HEADS)), menu(own.choice(_MENUS)), note(own.choice(_ASIDE)), form]
    comments = wrap(own.choice(_COMMENTS), "".join(
        wrap(own.choice(["div class=comment", "li", "div", "article class=comment"]),
             f"<p>{words(2, 60)}</p>") for _ in range(own.randint(1, 6))))
    after = [comments, note(own.choice(_ASIDE)), menu(own.choice(_MENUS)), note(own.choice(_ENDS))]
    page = [x for x in before if own.random() < 0.6] + [main] + [x for x in after if own.random() < 0.6]
    inside = "".join(page)
    if own.random() < 0.4:
        inside = wrap(own.choice(["div class=wrapper", "div id=page", "div class=container", "div"]), inside)
    html = f"<html><head><title>{words(2, 6)}</title></head><body>{inside}</body></html>"
    return html, "\n".join(article)


def example_pages(spark: SparkSession, n: int) -> DataFrame:
    """``n`` labelled pages (html, text), the same ones on every call."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(example_page, batch.column("id").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(html), pa.array(text)], ["html", "text"])

    return spark.range(n).mapInArrow(build, "html string, text string")
