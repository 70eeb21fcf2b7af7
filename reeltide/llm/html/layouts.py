"""Generate labelled synthetic training pages by filling random layouts with words from the corpus.

Pages whose markup identifies the article only teach the labeller about similar pages. Synthetic pages cover the rest:
sidebars, reader comments, adverts inside the article, and sites built entirely from anonymous ``div`` elements.

Class names are deliberately noisy so that the labeller does not overfit to them. Some are dropped, some are replaced
with unrecognised names, and some get a keyword from a different page section.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from reeltide.llm.html.blocks import CUES, MAIN_CUES, Block, read_blocks

# Private-use character that marks main text and is stripped after parsing.
_MAIN_TEXT_MARKER = chr(0xE000)
_TAGS = {
    "header": "header",
    "footer": "footer",
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "notice": "dialog",
    "article": "article",
    "main": "main",
}


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._explicitness = rng.choice([0, 0.7, 1, 1])
        self._foreignness = rng.choice([0, 0.5, 1])
        self._deceit = rng.choice([0, 0.5])

    def page(self) -> str:
        main = (
            self._some("menu", "advert", most=1)
            + self._article()
            + self._some("comments", "sidebar", most=2)
        )
        if self._chance.random() < 0.5:
            main = self._section("main", main)
        above = self._some(
            "header", "menu", "notice", "advert", "sidebar", "form", most=4
        )
        below = self._some(
            "comments", "sidebar", "advert", "form", "notice", most=3
        ) + self._some("footer", most=4)
        wrapper = f'<div class="{self._misleading("main")}">{{}}</div>'
        templates = [
            "{}",
            self._nameless("{}"),
            wrapper,
            "<form>{}</form>",
            "<table><tr><td>{}</td></tr></table>",
        ]
        return self._chance.choices(templates, [9, 3, 3, 1, 1])[0].format(
            above + main + below
        )

    def _text(self, *max_lengths: int) -> str:
        count = self._chance.randint(1, self._chance.choice(max_lengths))
        return html.escape(" ".join(self._chance.choices(self._words, k=count)))

    def _nameless(self, content: str, tag: str = "div") -> str:
        """Wrap ``content`` in an element with either no class or an uninformative one."""
        class_attr = ' class="xyz"' if self._chance.random() < self._foreignness else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _misleading(self, cue: str) -> str:
        """Return up to two misleading class names: boilerplate keywords for a main-content cue, and vice versa."""
        opposite_cues = [
            other for other in CUES if (other in MAIN_CUES) != (cue in MAIN_CUES)
        ]
        noise_cues = self._chance.choices(
            opposite_cues, k=sum(self._chance.random() < self._deceit for _ in range(2))
        )
        return " ".join(
            self._chance.choice(CUES[other].split()) for other in noise_cues
        )

    def _section(self, cue: str, content: str, honest: bool = False) -> str:
        tag = self._chance.choice(["div", "div", "section"])
        class_name = self._chance.choice(CUES[cue].split())
        if self._chance.random() >= self._explicitness:
            return self._nameless(content, tag)
        if cue in _TAGS and self._chance.random() < 0.6:
            tag, class_name = _TAGS[cue], ""
        return f'<{tag} class="{class_name} {"" if honest else self._misleading(cue)}">{content}</{tag}>'

    def _repeat(self, template: str, most: int, *max_lengths: int) -> str:
        return "".join(
            template.format(self._text(*max_lengths))
            for _ in range(self._chance.randint(1, most))
        )

    def _links(self) -> str:
        link_list = f"<ul>{self._repeat('<li><a href=x>{}</a></li>', 6, 2, 8)}</ul>"
        return self._chance.choice(
            [link_list, link_list, self._repeat("<a href=x>{}</a> ", 6, 2)]
        )

    def _comment(self) -> str:
        author = self._chance.choice(
            ["", f"<div>{self._text(3)}</div>", f"<h4>{self._text(3)}</h4>"]
        )
        content = author + self._repeat("<p>{}</p>", 2, 20, 80)
        templates = [
            "<article>{}</article>",
            "<ol><li>{}</li></ol>",
            self._nameless("{}"),
            "{}",
        ]
        return self._chance.choice(
            [
                self._section("comments", content),
                self._chance.choice(templates).format(content),
            ]
        )

    def _thread(self) -> str:
        return "".join(self._comment() for _ in range(self._chance.randint(1, 4)))

    def _foreign_thread(self, heading: str = "") -> str:
        tag = self._chance.choice(["div", "section"])
        return f'<{tag} id="xyz">{heading}{self._thread()}</{tag}>'

    def _furniture(self, cue: str) -> str:
        level = self._chance.randint(1 if cue == "header" else 2, 4)
        heading = self._chance.choice(["", f"<h{level}>{self._text(4)}</h{level}>"])
        if cue == "menu":
            return self._section(cue, self._links())
        if cue == "comments":
            use_unknown_id = self._chance.random() < 0.3
            return (
                self._foreign_thread(heading)
                if use_unknown_id
                else self._section(cue, heading + self._thread())
            )
        paragraphs = self._repeat(
            "<p>{}</p>", 2, 15, 80 if self._explicitness == 1 else 25
        )
        content = heading + self._chance.choice(
            [self._text(15), paragraphs, self._links()]
        )
        is_teaser = (
            cue == "sidebar" and self._explicitness == 1 and self._chance.random() < 0.3
        )
        return self._section(
            cue, f"<article>{content}</article>" if is_teaser else content
        )

    def _some(self, *cues: str, most: int) -> str:
        count = min(self._chance.randint(0, most), len(cues))
        return "".join(map(self._furniture, self._chance.sample(cues, count)))

    def _passage(self) -> str:
        def fill_template(template: str, tag: str, most: int, *max_lengths: int) -> str:
            return template.format(
                self._repeat(
                    f"<{tag}>{_MAIN_TEXT_MARKER}{{}}</{tag}>", most, *max_lengths
                )
            )

        if self._chance.random() < 0.04:
            return f"{_MAIN_TEXT_MARKER}{self._text(150)}<hr>"
        if self._chance.random() < 0.7:
            link = self._chance.choice(
                ["", "", f" <a href=x>{self._text(4)}</a> {self._text(20)}"]
            )
            content = f"{_MAIN_TEXT_MARKER}{self._text(10, 60, 150, 150)}{link}"
            return self._chance.choices(
                [f"<p>{content}</p>", self._nameless(content, "p")], [4, 1]
            )[0]
        wrapper = self._chance.choice(["blockquote", "section", "div"])
        template_specs = [
            ("{}", f"h{self._chance.randint(2, 6)}", 1, 8),
            ("{}", self._chance.choice(["blockquote", "pre", "div"]), 1, 60),
            (f"<{wrapper}>{{}}</{wrapper}>", "p", 3, 80),
            (self._chance.choice(["<ul>{}</ul>", "<ol>{}</ol>"]), "li", 4, 5, 25),
            (
                "<table><tbody><tr>{}</tr></tbody></table>",
                self._chance.choice(["td", "th"]),
                4,
                4,
            ),
            ("<dl>{}</dl>", self._chance.choice(["dt", "dd"]), 2, 15),
            ("<figure>{}</figure>", "figcaption", 1, 15),
        ]
        return fill_template(*self._chance.choice(template_specs))

    def _article(self) -> str:
        title = self._chance.choices(
            [f"<h1>{_MAIN_TEXT_MARKER}{self._text(14)}</h1>", ""], [5, 1]
        )[0]
        parts = [
            self._passage()
            for _ in range(self._chance.randint(1, self._chance.choice([3, 14])))
        ]
        # Some sites wrap every passage in a container, while others wrap only a few within the text.
        wrapper = self._nameless("{}", self._chance.choice(["div", "section"]))
        for index in self._chance.choices(
            [[], range(len(parts)), range(0, len(parts) - 1, 3)], [6, 1, 1]
        )[0]:
            parts[index] = wrapper.format(parts[index])
        if self._explicitness == 1:
            parts.insert(
                self._chance.randint(0, len(parts)),
                self._some("advert", "sidebar", "form", "notice", most=1),
            )
            parts.append(self._some("menu", "footer", "comments", most=2))
            title = self._chance.choice([title, title, self._section("header", title)])
        else:
            title = self._chance.choices([title, self._nameless(title)], [4, 1])[0]
        if self._chance.random() < 0.2:
            parts.append(self._foreign_thread())
        body_templates = [
            "{}",
            "{}",
            self._nameless("{}"),
            self._section("main", "{}", honest=True),
        ]
        body = self._chance.choice(body_templates).format("".join(parts))
        return self._section(
            self._chance.choice(["article", "article", "main"]), title + body
        )


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``words`` and return its blocks and their main-text labels."""
    blocks = read_blocks(_LayoutGenerator(words, rng).page())
    unmarked = [
        block._replace(
            text=block.text.removeprefix(_MAIN_TEXT_MARKER) or _MAIN_TEXT_MARKER
        )
        for block in blocks
    ]
    return unmarked, [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
