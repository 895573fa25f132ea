"""Synthetic HTML pages in varied layouts, each with its expected article text."""

import random

from tests.llm.corpus import generate_text

# How a page marks up its sections: semantic tags, descriptive class names, or neither.
MARKUP_STYLES = ("tags", "classes", "none")


class SyntheticPage:
    """A page with an article of mixed block types, menus, notices, ads, a sidebar and comments."""

    def __init__(self, seed: int, markup_style: str) -> None:
        self._draw = random.Random(seed)
        self._marking = markup_style
        self._said = []
        header = self._part("header", "site-header", self._words(2, 5) + self._links())
        notice = self._maybe("dialog", "cookie-notice", f"<p>{self._words(10, 30)}</p>")
        article = self._part("article", "post", self._story())
        comments = self._maybe("aside", "comments", self._comments())
        teaser = (
            f"<h3>{self._words(1, 3)}</h3>{self._links()}<p>{self._words(5, 25)}</p>"
        )
        sidebar = self._maybe("aside", "sidebar", teaser)
        advert = self._maybe("aside", "ad", self._words(5, 15))
        footer = self._part(
            "footer", "footer", f"<p>{self._words(5, 20)}</p>{self._links()}"
        )
        content = self._draw.choice(
            [
                f"{advert}{article}{comments}{sidebar}",
                f"<div>{sidebar}<div>{advert}{article}{comments}</div></div>",
                f"<table><tr><td>{sidebar}</td><td>{article}{advert}{comments}</td></tr></table>",
            ]
        )
        self.html = f"<html><body>{notice}{header}{content}{footer}</body></html>"
        self.article = " ".join(self._said)

    def _story(self) -> str:
        headline = f"<h1>{self._say(3, 10)}</h1>"
        layout = self._draw.choice(["flat", "body", "breaks", "boxes", "sections"])
        indices = range(self._draw.randint(1, 5))
        if layout == "breaks":
            return headline + "<br><br>".join(self._say(40, 120) for _ in indices)
        if layout == "boxes":
            return headline + "".join(
                f"<div>{self._say(40, 120)}</div>" for _ in indices
            )
        if layout == "flat":
            return headline + self._blocks()
        if layout == "body":
            return f"{headline}<div>{self._blocks()}</div>"
        return headline + "".join(
            f'<section id="s{index}"><h2>{self._say(1, 5)}</h2>{self._blocks()}</section>'
            for index in indices
        )

    def _blocks(self) -> str:
        first_paragraph = f"<p>{self._say(40, 120)}</p>"
        return first_paragraph + "".join(
            self._block() for _ in range(self._draw.randint(0, 7))
        )

    def _block(self) -> str:
        add_text = self._say
        indices = range(self._draw.randint(2, 12))
        match self._draw.choice(
            "p p p short linked heading list table quote code".split()
        ):
            case "short":
                return f"<p>{add_text(1, 4)}</p>"
            case "linked":
                return f'<p>{add_text(3, 30)} <a href="/x">{add_text(1, 4)}</a> <em>{add_text(3, 30)}</em></p>'
            case "heading":
                return f"<h3>{add_text(1, 5)}</h3>"
            case "list":
                return (
                    "<ul>"
                    + "".join(f"<li>{add_text(2, 40)}</li>" for _ in indices)
                    + "</ul>"
                )
            case "table":
                rows = "".join(
                    f"<tr><td>{add_text(1, 2)}<td>{add_text(1, 30)}" for _ in indices
                )
                return f"<table><tbody>{rows}</tbody></table>"
            case "quote":
                paragraphs = "".join(f"<p>{add_text(10, 60)}</p>" for _ in indices[:4])
                return f"<blockquote>{paragraphs}</blockquote>"
            case "code":
                return f"<pre><code>{add_text(2, 9)}\n    {add_text(2, 9)}</code></pre>"
        return f"<p>{add_text(15, 120)}</p>"

    def _comments(self) -> str:
        return f"<h3>{self._words(1, 2)}</h3>" + "".join(
            f'<div><a href="/u">{self._words(1, 2)}</a><p>{self._words(5, 60)}</p></div>'
            for _ in range(self._draw.randint(1, 8))
        )

    def _links(self) -> str:
        count = self._draw.randint(3, 12)
        items = "".join(
            f'<li><a href="/{n}">{self._words(1, 3)}</a></li>' for n in range(count)
        )
        return f"<ul>{items}</ul>"

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._marking == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            class_name
            if self._marking == "classes"
            else f"c{self._draw.randrange(10**6)}"
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _maybe(self, tag: str, class_name: str, inner_html: str) -> str:
        return self._draw.choice([self._part(tag, class_name, inner_html), ""])

    def _say(self, min_words: int, max_words: int) -> str:
        """Generate random text and record it as part of the expected article."""
        self._said.append(self._words(min_words, max_words))
        return self._said[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self._draw.randint(min_words, max_words), self._draw.randrange(10**9)
        )
