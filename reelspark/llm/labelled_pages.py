"""Generate a small synthetic training set for the default block classifier.

Pages are assembled from common site sections in three markup styles: semantic tags, semantic
class names, and plain divs. The classifier uses only the length and link density of the text,
so the words are random filler.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from reelspark.sources.tables import create_literal_table

# Maps each page section to its semantic tag and class name.
_PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "related": ("aside", "related"),
    "advert": ("aside", "advert"),
    "notice": ("dialog", "notice"),
    "signup": ("form", "signup"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Return synthetic pages with ``html`` and the expected ``main_text``, one block per line."""
    pages = [
        _PageGenerator(random.Random(f"{seed}/{n}"), n % 3) for n in range(n_pages)
    ]
    rows = [(page.html(), "\n".join(page.main_text)) for page in pages]
    return create_literal_table(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, markup_style: int):
        self.dice, self.markup = rng, markup_style
        self.main_text: list[str] = []

    def html(self) -> str:
        top = self.some(
            self.part("notice", f"<p>{self.words(8, 40)} {self.link(1, 2)}</p>"),
            self.part(
                "header", f"<div>{self.link(1, 3)}</div><p>{self.words(2, 10)}</p>"
            ),
            self.part("menu", self.links(1, 2)),
            self.part("advert", self.words(3, 25)),
        )
        format_comment = "<div><b>{}</b><p>{}</p></div>".format
        comments = (
            format_comment(self.words(1, 2), self.words(3, 50)) for _ in range(3)
        )
        bottom = self.some(
            self.part(
                "sidebar", f"<h3>{self.words(1, 3)}</h3><p>{self.words(5, 40)}</p>"
            ),
            self.part("related", f"<h3>{self.words(1, 3)}</h3>{self.links(3, 10)}"),
            self.part("comments", f"<h3>{self.words(1, 2)}</h3>{''.join(comments)}"),
            self.part(
                "signup", f"<p>{self.words(4, 20)}</p><input><button>go</button>"
            ),
            self.part("footer", f"{self.links(1, 2)}<p>{self.words(4, 30)}</p>"),
        )
        return f"<html><body>{top}{self.part('article', self.article())}{bottom}</body></html>"

    def article(self) -> str:
        weights = {
            "text": 12,
            "short": 4,
            "linked": 3,
            "heading": 2,
            "list": 1,
            "table": 1,
        }
        weights |= {"related": 1, "advert": 1 if self.markup < 2 else 0}
        kinds = self.dice.choices(
            list(weights), weights.values(), k=self.dice.randint(0, 12)
        )
        tag = self.dice.choice(["p", "p", "p", "div"])
        title = f"<h1>{self.main(1, 14)}</h1>"
        first_kind = "text" if self.markup == 2 else self.dice.choice(["text", "short"])
        return title + "".join(self.passage(kind, tag) for kind in [first_kind, *kinds])

    def passage(self, kind: str, tag: str) -> str:
        match kind:
            case "text":
                return f"<{tag}>{self.main(20, 150)}</{tag}>"
            case "short":
                return f"<{tag}>{self.main(1, 19)}</{tag}>"
            case "linked":
                plain_text = self.words(2, 30)
                anchor_text = self.words(1, 8)
                self.main_text.append(f"{plain_text} {anchor_text}")
                return f'<{tag}>{plain_text} <a href="/">{anchor_text}</a></{tag}>'
            case "heading":
                return f"<h2>{self.main(1, 8)}</h2>"
            case "list":
                return (
                    f"<ul>{''.join(f'<li>{self.main(1, 15)}</li>' for _ in 'abc')}</ul>"
                )
            case "table":
                return f"<table><tr><td>{self.main(1, 5)}<td>{self.main(1, 9)}</table>"
            case "related":
                return self.part(kind, self.links(1, 9))
            case _:
                return self.part(kind, self.words(3, 30))

    def part(self, name: str, content: str) -> str:
        tag, css_class = _PAGE_SECTIONS[name]
        start_tag = (tag, f'div class="{css_class}"', "div")[self.markup]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def some(self, *sections: str) -> str:
        return "".join(self.dice.sample(sections, self.dice.randint(0, len(sections))))

    def main(self, min_words: int, max_words: int) -> str:
        self.main_text.append(self.words(min_words, max_words))
        return self.main_text[-1]

    def links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self.link(min_words, max_words)}</li>"
            for _ in range(self.dice.randint(2, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        n_words = self.dice.randint(min_words, max_words)
        return self.dice.randbytes(3 * n_words).hex(" ", 3)
