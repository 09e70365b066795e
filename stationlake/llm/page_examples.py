"""Training examples for the block labeller, generated without manual annotation.

Pages with semantic article markup are weakly labelled from that markup. Their sentences also fill
synthetic layouts with fewer markup cues, so the network learns to identify articles from context.
"""

from __future__ import annotations

import html
import random

from stationlake.llm.html_blocks import Block, extract_text_blocks

# Maps each boilerplate section to its semantic HTML element, if any, and its common class names.
BOILERPLATE_SECTIONS = {
    "menu": ("nav", "breadcrumb breadcrumbs menu nav navbar navigation pagination"),
    "header": ("header", "header masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright footer"),
    "sidebar": ("aside", "complementary popular recommended related sidebar widget"),
    "notice": ("dialog", "alert banner consent cookie cookies modal notice popup"),
    "advert": (None, "ad ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "login newsletter search signup subscribe"),
    "tools": (None, "byline share sharing social tags"),
    "comments": (None, "comment comments discussion replies reply responses"),
}
ARTICLE_CLASS_NAMES = "article content entry main post story"
NEUTRAL_CLASS_NAMES = (
    "block body box col container grid inner item layout page row section text wrapper"
)

# Common boilerplate phrases for each section.
BOILERPLATE_PHRASES = {
    "footer": [
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Contact us",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "About the author",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept cookies.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!"],
    "form": ["Subscribe to our newsletter", "Sign in", "Search", "Your e-mail address"],
    "tools": ["Share this", "Print", "Posted by", "Tags:"],
    "comments": ["Comments", "Leave a reply", "Reader comments", "3 responses"],
}

# A private-use sentinel character that marks synthetic article blocks; stripped after labelling.
_TAG = "\ue000"

_BOILERPLATE_CUES = frozenset(
    [tag for tag, _ in BOILERPLATE_SECTIONS.values() if tag]
    + ["button", "label"]
    + [
        "." + name
        for _, names in BOILERPLATE_SECTIONS.values()
        for name in names.split()
    ]
)

Example = tuple[list[Block], list[bool]]


def self_labelled(page: str) -> Example | None:
    """Label a page's blocks from its ``article`` element, falling back to ``main``.

    Return ``None`` if neither element contains a non-boilerplate block.
    """
    blocks = extract_text_blocks(page)
    for container_tag in ("article", "main"):
        labels = [
            container_tag in block.path and not _is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


def _is_boilerplate(block: Block) -> bool:
    cues = block.path & _BOILERPLATE_CUES
    return bool(cues - {"header", ".header"} if "h1" in block.path else cues)


class SyntheticPageGenerator:
    """Generates random pages with semantic HTML5 elements, descriptive class names, or neither."""

    def __init__(self, sentences: list[str], seed: int = 0):
        self._random = random.Random(seed)
        fallback_phrases = [
            phrase for phrases in BOILERPLATE_PHRASES.values() for phrase in phrases
        ]
        self._words = (
            " ".join(sentences or fallback_phrases).replace(_TAG, "").split()
            or fallback_phrases
        )
        self._style = "plain"

    def example(self) -> Example:
        """Generate a page and return its blocks with labels marking the article blocks."""
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "plain"]
        )
        top = self._some(notice=0.3, header=0.7, menu=0.8, advert=0.3)
        left = self._some(sidebar=0.2)
        right = self._some(sidebar=0.6, advert=0.2, form=0.2)
        main_column = self._article() + self._some(tools=0.2, sidebar=0.2, comments=0.5)
        middle = self._wrap(left + self._wrap(main_column, "main") + right, "main")
        page = self._wrap(top + middle + self._some(footer=0.9, notice=0.2), "div")
        blocks = extract_text_blocks(page)
        labels = [_TAG in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_TAG, "")
        return blocks, labels

    def _article(self) -> str:
        choice = self._random.choice
        rand = self._random.random
        title = f"<h1>{_TAG}{self._text(1, 12)}</h1>" if rand() < 0.9 else ""
        insert_prob = 0.0 if self._style == "plain" else choice([0.0, 0.05, 0.2])
        header = title + self._some(tools=2 * insert_prob)
        if self._style != "plain" and rand() < 0.25:
            header = choice(
                ["<header>{}</header>", '<div class="post-header">{}</div>']
            ).format(header)
        tag = choice(["p"] * 5 + ["div"])
        max_words = choice([40, 90, 200])
        parts = []
        for _ in range(choice([1, 2, 3, 5, 8, 12, 25])):
            text = _TAG + self._text(
                1 if rand() < 0.2 else 15, choice([16, max_words, max_words])
            )
            if rand() < 0.2:
                text += (
                    f' <a href="/">{self._text(1, 4)}</a> <em>{self._text(1, 9)}</em>'
                )
            inline_template = choice(
                ["{}"] * 9 + ["<b>{}</b>", "<em>{}</em>", "<span>{}</span>"]
            )
            parts.append(f"<{tag}>{inline_template.format(text)}</{tag}>")
            if rand() < 0.25:
                parts.append(self._article_extra())
            parts.append(
                self._some(
                    advert=insert_prob, sidebar=insert_prob / 3, form=insert_prob / 3
                )
            )
        footer = self._some(
            tools=2 * insert_prob,
            notice=insert_prob,
            footer=insert_prob,
            comments=2 * insert_prob,
        )
        return self._box(
            "article",
            ARTICLE_CLASS_NAMES,
            header + self._wrap("".join(parts), "section") + footer,
        )

    def _article_extra(self) -> str:
        outer_template, item_template, max_items = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<pre><code>{}</code></pre>", 1),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 5),
                ("<ol>{}</ol>", "<li>{}</li>", 5),
                ("<table><tbody><tr>{}</tr></tbody></table>", "<td>{}</td>", 6),
                ("<table><tr>{}</tr></table>", "<th>{}</th>", 3),
            ]
        )
        num_items = self._random.randint(1, max_items)
        return outer_template.format(
            "".join(
                item_template.format(_TAG + self._text(1, 14)) for _ in range(num_items)
            )
        )

    def _furniture(self, section: str) -> str:
        choice = self._random.choice
        randint = self._random.randint
        phrase = (
            choice([choice(BOILERPLATE_PHRASES[section]), self._text(1, 4)])
            if section in BOILERPLATE_PHRASES
            else ""
        )
        if section == "menu":
            body = self._links(2)
        elif section == "header":
            title_template = choice(
                ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
            )
            body = title_template.format(self._text(1, 3)) + choice(
                ["", f"<p>{self._text(3, 12)}</p>"]
            )
        elif section == "sidebar":
            blurb = choice(["", f"<p>{self._text(8, 60)}</p>"])
            body = f"<h3>{phrase}</h3>{blurb}{self._links(9) if not blurb or randint(0, 2) else ''}"
        elif section == "form":
            blurb = choice(["", f"<p>{self._text(4, 25)}</p>"])
            body = f"{blurb}<label>{phrase}</label><input><button>{self._text(1, 2)}</button>"
        elif section == "comments":
            tag = choice(
                ["article", "div", "li"] if self._style == "semantic" else ["div", "li"]
            )
            author_template = choice(
                ["<div><b>{}</b></div>", '<p><a href="/">{}</a> wrote:</p>', "{}"]
            )
            author_template = (
                author_template
                if self._style == "plain"
                else choice([author_template, ""])
            )
            comments = (
                f"<{tag}>{author_template.format(self._text(1, 2))}<p>{self._text(3, 90)}</p></{tag}>"
                for _ in range(randint(1, 6))
            )
            body = choice([f"<h2>{phrase}</h2>", f"<h3>{phrase}</h3>", ""]) + "".join(
                comments
            )
        else:
            max_words = 25 if self._style == "plain" else choice([12, 25, 70])
            body = choice(["{}", "<p>{}</p>"]).format(
                f"{phrase} {self._text(0, max_words)}"
            )
            body += choice(["", self._links(2)])
        return self._box(*BOILERPLATE_SECTIONS[section], body)

    def _some(self, **section_probs: float) -> str:
        sections = (
            section
            for section, prob in section_probs.items()
            if self._random.random() < prob
        )
        return "".join(map(self._furniture, sections))

    def _box(self, element: str | None, class_names: str, body: str) -> str:
        choice = self._random.choice
        rand = self._random.random
        if self._style == "semantic" and element and rand() < 0.75:
            return f'<{element} class="{choice(["", choice(class_names.split())])}">{body}</{element}>'
        use_class_name = self._style != "plain" and rand() < 0.9
        class_name = choice(class_names.split()) if use_class_name else ""
        tag = choice(["div"] * 4 + ["section"])
        extra_class = choice(["", choice(NEUTRAL_CLASS_NAMES.split())])
        return f'<{tag} class="{class_name} {extra_class}">{body}</{tag}>'

    def _wrap(self, body: str, element: str) -> str:
        if self._random.random() < 0.5:
            return body
        if self._style == "plain" and self._random.random() < 0.2:
            return f"<table><tr><td>{body}</td></tr></table>"
        return self._box(element, f"{NEUTRAL_CLASS_NAMES} content main", body)

    def _links(self, max_words: int) -> str:
        num_links = self._random.randint(2, 7)
        links = [
            f'<a href="/">{self._text(1, max_words)}</a>' for _ in range(num_links)
        ]
        if self._random.random() < 0.3:
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        num_words = self._random.randint(min_words, max_words)
        words = (
            self._words[index % len(self._words)]
            for index in range(start, start + num_words)
        )
        return html.escape(" ".join(words))
