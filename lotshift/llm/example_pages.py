"""Labelled pages to learn from: common layouts, put together from regions whose role is known.

Every element with main text carries the attribute ``data-main``, which readers of
pages ignore.  Texts are random letters, because only their length, links and
punctuation matter.
"""

from __future__ import annotations

import re

import numpy as np

# Elements, with their classes, that hold the article of a page.
ARTICLE = "article|main|main article|article.post|div.content|div.post-content|div.entry-content|div.article-body|div.story|section.text|div.page-content|div.body-copy|div|td"
# Regions beside it, by the kind of text they hold.
LINKS = "nav|nav.main-menu|div.menu|div.navigation|div.navbar|ul.breadcrumb|div.toolbar|div.share|div.social|div.tags|div.pagination|div.toc|header nav|aside nav"
SHORT = "header|div.header|div.masthead|div.logo|div.topbar|form|form.search|div.login|div.signup|div.search|div.byline-box|fieldset"
SENTENCES = (
    "div.ad|div.ads|div.advert|div.advertisement|aside.ad|div.sponsored|div.promo|div.promotion|div.banner|div.cookie|div.cookie-consent|div.notice|section.notice|div.alert"
    "|div.popup|div.newsletter|div.subscribe|div.modal|div.overlay|div.gdpr|div.disclaimer|div.paywall|aside|aside.sidebar|div.sidebar|div.widget|div.related|div.recommended"
    "|div.popular|div.trending|div.teaser|form.newsletter")
COMMENTS = "div.comments|section.comments|div.comment-list|ol.commentlist|div.replies|div.discussion|div.responses|div.reader-comments|section.feedback"
FOOTER = "footer|div.footer|footer.site-footer|div.copyright|div.legal|div.bottom"


class _Writer:
    def __init__(self, rng: np.random.Generator):
        self.rng = rng

    def words(self, least: int, most: int) -> str:
        """Few words more often than many."""
        n = int(np.exp(self.rng.uniform(np.log(least), np.log(most + 1))))
        text = " ".join("".join(self.rng.choice(list("etaoinshrdlu"), self.rng.integers(1, 10))) for _ in range(n))
        return text[:1].upper() + text[1:]

    def sentences(self, least: int, most: int) -> str:
        text = self.words(least, most)
        return re.sub(r"(\w+ \w+ \w+ \w+ \w+) ", lambda m: m[1] + str(self.rng.choice([" ", ", ", ". "])), text) + str(self.rng.choice([".", ".", ".", "!", "?", ""]))

    def one_of(self, kinds: str) -> str:
        return str(self.rng.choice(kinds.split("|")))

    def wrap(self, kind: str, inner: str, named: bool = True) -> str:
        """``inner`` inside elements such as ``main div.text``; without ``named``, inside plain ones."""
        for part in reversed(kind.split()):
            tag, _, name = part.partition(".")
            tag, name = (tag, name) if named else ("div", "")
            mark = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
            inner = f"<{tag}{mark}>{inner}</{tag}>"
        return inner

    def beside(self, named: bool) -> str:
        kind = self.rng.integers(3)
        if kind == 0:
            items = [f'<a href="/">{self.words(1, 4)}</a>' for _ in range(self.rng.integers(2, 8))]
            return self.wrap(self.one_of(LINKS), "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.rng.random() < 0.7 else " ".join(items), named)
        if kind == 1:
            return self.wrap(self.one_of(SHORT), self.words(1, 6), named)
        texts = [self.sentences(3, 40) for _ in range(self.rng.integers(1, 4))]
        return self.wrap(self.one_of(SENTENCES), texts[0] if len(texts) == 1 else "".join(f"<p>{x}</p>" for x in texts), named)

    def article(self, named: bool) -> str:
        parts = [f"<h1 data-main>{self.words(2, 14)}</h1>"] if self.rng.random() < 0.8 else []
        if parts and self.rng.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.rng.integers(1, 12)):
            tag = self.rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "ul", "pre", "td", "figcaption"])
            if tag == "ul":
                parts.append("<ul>" + "".join(f"<li data-main>{self.sentences(1, 20)}</li>" for _ in range(3)) + "</ul>")
            elif tag == "td":
                parts.append("<table><tr>" + "".join(f"<td data-main>{self.words(1, 4)}</td>" for _ in range(3)) + "</tr></table>")
            else:
                parts.append(f"<{tag} data-main>{self.words(1, 8) if tag == 'h2' else self.sentences(1 if named else 8, 150)}</{tag}>")
            if named and self.rng.random() < 0.08:
                parts.append(self.beside(named))
        return "".join(parts)

    def comments(self) -> str:
        each = self.one_of("div.comment|article.comment|li.comment|div|p")
        return self.wrap(self.one_of(COMMENTS), "".join(self.wrap(each, f"<p>{self.sentences(1, 60)}</p>") for _ in range(self.rng.integers(1, 6))))

    def page(self) -> str:
        named = self.rng.random() < 0.9
        article, comments = self.article(named), self.comments() if named and self.rng.random() < 0.4 else ""
        inside = self.rng.random() < 0.5
        body = "".join(self.beside(named) for _ in range(self.rng.integers(0, 4)))
        body += self.wrap(self.one_of(ARTICLE), article + comments * inside, named) + comments * (not inside)
        body += "".join(self.beside(named) for _ in range(self.rng.integers(0, 3)))
        body += self.wrap(self.one_of(FOOTER), f"© {self.words(1, 3)} · {self.sentences(2, 12)}", named)
        if self.rng.random() < 0.4:
            body = self.wrap(self.one_of("div.page|div.wrapper|div.container|div#root|div"), body)
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{body}</body></html>"


def example_pages(count: int = 600, seed: int = 1) -> list[str]:
    """``count`` pages whose elements of main text are marked ``data-main``."""
    writer = _Writer(np.random.default_rng(seed))
    return [writer.page() for _ in range(count)]
