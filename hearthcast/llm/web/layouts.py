"""Synthetic labeled pages in common web layouts, for users without their own training data.

Each page combines an article with typical boilerplate, marked up with semantic tags, class names or
neither. The text is filler, since no feature depends on its meaning.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthcast.llm.web.blocks import SECTION_KEYWORDS

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "footer": ["footer"],
    "form": ["form"],
    "header": ["header"],
    "menu": ["nav"],
    "sidebar": ["aside"],
}


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 2000) -> DataFrame:
    """Generate a deterministic DataFrame of pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_LayoutGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(0, n_pages, numPartitions=4).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self.dice = random.Random(seed)
        [self.style] = self.dice.choices(["semantic", "classes", "bare"], [5, 3, 2])
        self.main_text: list[str] = []

    def page(self) -> dict[str, str]:
        preamble = self.some(
            header=0.6, menu=0.8, notice=0.4, advert=0.4, form=0.15, sidebar=0.15
        )
        content = self.article() + self.some(
            advert=0.2, comments=0.4, form=0.15, sidebar=0.5
        )
        if self.style != "bare" and self.chance(0.3):
            content = self.wrap("article", self.some(menu=0.3, notice=0.1) + content)
        elif self.style != "bare" and self.main_text:
            preamble = preamble + self.aside(0.2)
            content = content + self.aside(0.3)
        body = preamble + content + self.some(advert=0.2, footer=0.9, notice=0.2)
        template = self.dice.choice(["{}", "<div>{}</div>"])
        if self.style != "bare" and self.chance(0.15):
            # A page-level wrapper can be a form, or be named after a section in its layout.
            section = self.dice.choice(
                ["sidebar", "sidebar", "header", "menu", "footer"]
            )
            template = self.dice.choice(
                ["<form>{}</form>", *[f'<div class="layout-{section}">{{}}</div>'] * 3]
            )
        return {
            "html": f"<html><body>{template.format(body)}</body></html>",
            "main_text": "\n".join(self.main_text),
        }

    def article(self) -> str:
        if self.style != "bare" and self.chance(0.04):
            return ""
        title = f"<h1>{self.kept(self.words(1, 12))}</h1>" if self.chance(0.9) else ""
        if self.style != "bare" and self.chance(0.2):
            title = self.wrap("header", title)
        sections = [self.section() for _ in range(self.dice.choice([1, 1, 1, 2, 3]))]
        template = self.dice.choice(
            ["{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(
            sections if self.style == "bare" else map(template.format, sections)
        )
        if self.style != "bare":
            body += self.some(sidebar=0.15, footer=0.15, form=0.1, comments=0.2)
        return self.wrap("article", title + body)

    def section(self) -> str:
        templates = [
            "<p>{}</p>",
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
            "{}<br>",
        ]
        templates += [
            "<ul><li>{}<li>{}</ul>",
            "<ol><li>{}<li>{}</ol>",
            "<dl><dt>{}<dd>{}</dl>",
            "<div>{}</div>",
        ]
        templates += [
            "<table><tr><th>{}<td>{}</table>",
            "<figure><figcaption>{}</figcaption></figure>",
        ]
        fragments = []
        for template in self.dice.choices(
            templates, [20, *[1] * (len(templates) - 1)], k=self.dice.randint(1, 7)
        ):
            is_paragraph = template in ("<p>{}</p>", "{}<br>")
            texts = [
                self.prose(120) if is_paragraph else self.words(1, 15)
                for _ in range(template.count("{}"))
            ]
            fragments.append(template.format(*map(self.kept, texts)))
            if self.style != "bare":
                fragments.append(
                    self.some(
                        advert=0.04, form=0.01, menu=0.01, notice=0.01, sidebar=0.02
                    )
                )
        return "".join(fragments)

    def furniture(self, section: str) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.5) else ""
        text = self.dice.choice(["{}", "<p>{}</p>"]).format(
            self.prose(15 if self.style == "bare" else 70)
        )
        if section == "comments":
            inner = heading + "".join(
                self.comment() for _ in range(self.dice.randint(1, 5))
            )
        elif section == "footer":
            inner = (
                self.links() * self.chance(0.4) + "&copy; " * self.chance(0.7) + text
            )
        elif section == "form":
            return self.wrap(
                section, f"<form>{text}<label>{self.words(1, 3)}</label><input></form>"
            )
        elif section == "header":
            template = self.dice.choice(
                [
                    "<h1>{}</h1>",
                    '<h1><a href="/">{}</a></h1>',
                    '<a href="/">{}</a>',
                    "{}",
                ]
            )
            inner = (
                template.format(self.words(1, 4))
                + f"<p>{self.prose(15)}</p>" * self.chance(0.4)
                + self.some(menu=0.4)
            )
        elif section == "menu":
            inner = self.links() + self.words(1, 8) * self.chance(0.2)
        elif section == "sidebar":
            teaser = self.wrap(
                "article",
                f'<h3><a href="/">{self.words(2, 9)}</a></h3><p>{self.prose(20)}</p>',
            )
            inner = heading + self.dice.choice(
                [self.links(), self.links(), text, text, teaser]
            )
        else:
            inner = text + self.links() * self.chance(0.1)
        return self.wrap(section, inner)

    def comment(self) -> str:
        text = self.prose(30 if self.style == "bare" else 120)
        template = self.dice.choice(
            ["<p>{}: {}</p>", "<div><b>{}</b><p>{}</p></div>", "<ol><li>{}<p>{}</ol>"]
        )
        comment = template.format(self.words(1, 2), text)
        return (
            self.wrap(self.dice.choice(["comments", "article"]), comment)
            if self.chance(0.6)
            else comment
        )

    def aside(self, probability: float) -> str:
        """With the given probability, generate text without section markup to place beside a marked-up article."""
        template = self.dice.choice(
            [
                "<div>{}</div>",
                "<div><p>{}</p></div>",
                "<section><p>{}</p></section>",
                "<p>{}</p>",
            ]
        )
        return template.format(self.prose(80)) * self.chance(probability)

    def some(self, **probabilities: float) -> str:
        return "".join(
            self.furniture(section)
            for section, prob in probabilities.items()
            if self.chance(prob)
        )

    def wrap(self, section: str, inner: str) -> str:
        if self.style == "bare":
            return self.dice.choice(
                ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
            ).format(inner)
        if self.style == "semantic" and section in _SEMANTIC_TAGS:
            tag = self.dice.choice(_SEMANTIC_TAGS[section])
            return f"<{tag}>{inner}</{tag}>"
        tag = self.dice.choice(
            ["div", "div", "div", "section", "p" if "<" not in inner else "div"]
        )
        return f'<{tag} class="{self.dice.choice(SECTION_KEYWORDS[section].split())}">{inner}</{tag}>'

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(1, self.dice.choice([2, 9]))}</a>'
            for _ in range(self.dice.randint(1, 7))
        ]
        return (
            " | ".join(links)
            if self.chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def kept(self, text: str) -> str:
        """Record a block of the main text and return it, randomly turning its first word into a link."""
        self.main_text.append(text)
        first, space, rest = text.partition(" ")
        return f'<a href="/">{first}</a>{space}{rest}' if self.chance(0.15) else text

    def prose(self, max_words: int) -> str:
        return self.words(
            1, self.dice.choice([max_words // 4, max_words, max_words])
        ) + "." * self.chance(0.85)

    def words(self, min_words: int, max_words: int) -> str:
        filler = self.dice.choices(
            ["lorem", "ipsum", "dolor", "sit", "amet"],
            k=self.dice.randint(min_words, max_words),
        )
        return " ".join(filler)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
