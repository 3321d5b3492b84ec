"""Labelled pages to train the extraction model on.

Pages are drawn from a grammar of common layouts: the article sits in one of
several containers, among menus, notices, adverts, comments and the like. Each
element states in ``data-content`` whether its text belongs to the article;
elements without the attribute follow their parent. Words are made up, so that
only structure, names and shape of the text can be learned.
"""

from __future__ import annotations

from random import Random

LABEL = "data-content"

#: Tags and names that mark what does not belong to an article, by kind.
SURROUNDINGS = {
    "menu": ("nav div ul", "nav navbar navigation menu main-menu topnav breadcrumb breadcrumbs pagination pager tabs toolbar skip-links"),
    "header": ("header header div", "header site-header page-header masthead top-bar branding logo"),
    "footer": ("footer footer div", "footer site-footer page-footer copyright colophon bottom legal"),
    "sidebar": ("aside aside div section", "sidebar side-bar widget rail related related-posts recommended more-stories popular trending tags archive"),
    "notice": ("div section p", "notice cookie cookie-notice cookies consent gdpr alert popup modal overlay paywall announcement banner"),
    "advert": ("div div aside ins section p", "ad ads ad-slot advert advertisement adsense sponsor sponsored promo promotion promoted"),
    "form": ("form form div", "newsletter subscribe signup login search search-form contact-form feedback-form"),
    "comments": ("section div ol ul", "comments comment-list comment-section commentlist discussion replies responses reader-comments respond disqus user-comments"),
    "share": ("div ul", "share sharing social social-links follow"),
}

ARTICLE_TAGS = "article article article main div section"
ARTICLE_NAMES = "article content main post entry story body text article-body post-content entry-content main-content story-text page-content blog-post"
SYLLABLES = "an ber con de er fa go hu in ka lo mi ne or pa qui re so ta un ve wi y zo él ñu ß ö".split()


class _Writer:
    def __init__(self, rng: Random):
        self.rng = rng

    def pick(self, words: str) -> str:
        return self.rng.choice(words.split())

    def prose(self, low: int, high: int) -> str:
        words = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(low, high))]
        for i in range(self.rng.randint(3, 12), len(words), 9):
            words[i] += self.rng.choice([".", ",", ".", " &amp;", "!"])
        return " ".join(words).capitalize() + self.rng.choice([".", ".", ".", "", "?"])

    def attributes(self, names: str) -> str:
        """Mostly a telling name; sometimes none, or one made by a build tool."""
        roll = self.rng.random()
        if roll < 0.12:
            return ""
        if roll < 0.24:
            return f' class="c{self.rng.randint(1, 99)} x{self.rng.randint(1, 99)}"'
        return f' {self.pick("class class id")}="{self.pick(names)}"'

    def links(self, tag: str) -> str:
        items = [f'<a href="/{i}">{self.prose(1, 4)}</a>' for i in range(self.rng.randint(2, 7))]
        return "".join(f"<li>{a}</li>" for a in items) if tag in ("ul", "ol") else f"<ul>{''.join(f'<li>{a}</li>' for a in items)}</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def comment(self) -> str:
        tag = self.pick("div li article p section")
        body = self.prose(3, 60) if tag == "p" or self.rng.random() < 0.3 else "".join(f"<p>{self.prose(3, 50)}</p>" for _ in range(self.rng.randint(1, 3)))
        name = self.rng.choice([' class="comment"', ' class="comment-body"', ' class="reply"', "", ""])
        return f"<{tag}{name}>{body}</{tag}>"

    def surrounding(self, kind: str) -> str:
        tags, names = SURROUNDINGS[kind]
        tag = self.pick(tags)
        telling = tag in ("nav", "header", "footer", "aside", "form") or kind in ("menu", "share")
        named = self.attributes(names) if telling else f' {self.pick("class class id")}="{self.pick(names)}"'
        if kind in ("menu", "share"):
            inner = self.links(tag)
        elif kind == "comments":
            inner = f"<{self.pick('h2 h3')}>{self.prose(1, 3)}</{self.pick('h2 h3')}>" * (tag in ("section", "div")) + "".join(self.comment() for _ in range(self.rng.randint(1, 5)))
        elif kind == "form":
            inner = f"<label>{self.prose(1, 4)}</label><input name=q><button>{self.prose(1, 2)}</button>" + f"<p>{self.prose(3, 25)}</p>" * self.rng.randint(0, 1)
        elif kind == "sidebar" and self.rng.random() < 0.5:
            inner = f"<h3>{self.prose(1, 4)}</h3>" + self.links("div")
        elif tag == "p" or self.rng.random() < 0.5:
            inner = self.rng.choice(["", "&copy; "]) + self.prose(2, 40)
        else:
            inner = f"<h2>{self.prose(1, 4)}</h2>" * self.rng.randint(0, 1) + "".join(f"<p>{self.prose(2, 40)}</p>" for _ in range(self.rng.randint(1, 3)))
        return f'<{tag}{named} {LABEL}="0">{inner}</{tag}>'

    def block(self) -> str:
        roll = self.rng.random()
        if roll < 0.7:
            text = self.prose(1, 5) if self.rng.random() < 0.2 else self.prose(5, 120)
            return f"<p>{text}</p>" if self.rng.random() < 0.9 else f'<p>{self.prose(3, 30)} <a href="#">{self.prose(1, 6)}</a> {text}</p>'
        if roll < 0.8:
            tag = self.pick("h2 h3 h4")
            return f"<{tag}>{self.prose(1, 8)}</{tag}>"
        if roll < 0.87:
            return f"<ul>{''.join(f'<li>{self.prose(2, 25)}</li>' for _ in range(self.rng.randint(2, 6)))}</ul>"
        if roll < 0.92:
            return f"<blockquote><p>{self.prose(5, 40)}</p></blockquote>"
        if roll < 0.96:
            return f"<figure><img src=x><figcaption>{self.prose(3, 15)}</figcaption></figure>"
        return f"<table>{''.join(f'<tr><td>{self.prose(1, 3)}</td><td>{self.prose(1, 3)}</td></tr>' for _ in range(3))}</table>"

    def article(self) -> str:
        blocks = [self.block() for _ in range(self.rng.randint(1, 14))]
        for kind in ("advert", "share", "sidebar", "form", "notice"):
            if self.rng.random() < 0.15:
                blocks.insert(self.rng.randint(0, len(blocks)), self.surrounding(kind))
        if self.rng.random() < 0.2:
            blocks.append(self.surrounding("comments"))
        title = f"<h1>{self.prose(2, 12)}</h1>"
        if self.rng.random() < 0.2:
            title = f"<header>{title}</header>"
        body = "".join(blocks)
        if self.rng.random() < 0.4:
            body = f"<div{self.attributes(ARTICLE_NAMES)}>{body}</div>"
        tag = self.pick(ARTICLE_TAGS)
        return f'<{tag}{self.attributes(ARTICLE_NAMES)} {LABEL}="1">{title if self.rng.random() < 0.9 else ""}{body}</{tag}>'

    def page(self) -> str:
        some = lambda kinds, p: "".join(self.surrounding(k) for k in kinds.split() if self.rng.random() < p)
        middle = self.article() + some("sidebar comments advert", 0.4)
        if self.rng.random() < 0.4:
            middle = f'<div class="{self.pick("wrapper container page site layout row")}">{middle}</div>'
        return f'<html><body {LABEL}="0">{some("notice header menu advert form", 0.5)}{middle}{some("share form footer notice", 0.5)}</body></html>'


def labelled_pages(n: int = 600, seed: int = 1) -> list[str]:
    writer = _Writer(Random(seed))
    return [writer.page() for _ in range(n)]
