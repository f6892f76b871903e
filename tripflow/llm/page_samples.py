"""Labelled web pages to train page text extraction on.

The pages are made up: layouts that sites commonly use, filled with invented words, so that the labels are certain and
the trained model depends on structure instead of any language.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren tus vel dor ani shu per gal ist on ebra qui ném ör za".split()
MAIN = ['<article>', '<article class="{}">', '<main>', '<main id="{}">', '<div class="{}">', '<div id="{}">', '<section class="{}">']
MAIN_NAMES = ["content", "post", "entry", "entry-content", "article", "article-body", "story", "main", "main-content", "post-body", "text", "page"]
BOILERPLATE = {
    "top": (["<header>", '<div class="{}">', '<div id="{}">'], ["header", "masthead", "topbar", "site-header", "logo", "branding"]),
    "menu": (["<nav>", '<nav class="{}">', '<ul class="{}">', '<div class="{}">', '<div role="navigation">'], ["menu", "navbar", "nav", "breadcrumbs", "links", "tabs"]),
    "notice": (['<div class="{}">', '<div id="{}">', '<p class="{}">', '<div role="alert">'], ["cookie", "cookie-notice", "notice", "consent", "alert", "banner", "gdpr", "popup", "newsletter", "subscribe"]),
    "advert": (['<div class="{}">', '<aside class="{}">', '<section class="{}">'], ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promoted"]),
    "side": (["<aside>", '<aside class="{}">', '<div class="{}">', '<div id="{}">'], ["sidebar", "widget", "related", "recommended", "share", "social", "tags", "author-box"]),
    "form": (["<form>", '<form class="{}">', '<form action="/search">'], ["search", "login", "signup", "contact"]),
    "comments": (['<section class="{}">', '<div class="{}">', '<div id="{}">', '<ol class="{}">'], ["comments", "comment-list", "comment", "replies", "discussion", "responses", "reader-comments"]),
    "bottom": (["<footer>", '<footer class="{}">', '<div class="{}">', '<div id="{}">'], ["footer", "copyright", "legal", "site-footer", "colophon"]),
}


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of its blocks that belong to the article."""
    rng, main = random.Random(seed), set()

    def words(low: int, high: int) -> str:
        out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return (" ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in out)).capitalize() + rng.choice([".", "", ".", "!"])

    def opened(choices: list[str], names: list[str]) -> tuple[str, str]:
        tag = rng.choice(choices).format(rng.choice(names))
        return tag, f"</{tag[1:].split()[0].rstrip('>')}>"

    def boilerplate(kind: str) -> str:
        start, end = opened(*BOILERPLATE[kind])
        if kind == "menu" or kind in ("side", "bottom", "top") and rng.random() < 0.4:
            item = "<li>" if rng.random() < 0.7 else "<span>"
            inner = "".join(f'{item}<a href="/{i}">{words(1, 3)}</a></{item[1:]}' for i in range(rng.randint(2, 7)))
        elif kind == "form":
            inner = f"<label>{words(1, 4)}</label><input name=q><select><option>{words(1, 2)}<option>{words(1, 2)}</select><button>{words(1, 2)}</button>"
        elif kind == "comments":
            inner = "".join(rng.choice(["<p>{}</p>", "<div class=comment><b>{}</b><p>{}</p></div>", "<li>{}</li>"]).replace("{}", words(3, 40), 1).replace("{}", words(5, 60)) for _ in range(rng.randint(1, 4)))
        else:
            inner = "".join(rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>", "<div>{}</div>", "<h1>{}</h1>" if kind == "top" else "<h2>{}</h2>"]).format(words(2, 30)) for _ in range(rng.randint(1, 3)))
        return start + inner + end

    def block(text: str, form: str) -> str:
        main.add(" ".join(text.split()))
        return form.format(text)

    start, end = opened(MAIN, MAIN_NAMES)
    parts = [block(words(2, 12), rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>"]))]
    for _ in range(rng.randint(0, 12)):
        parts.append(block(words(*rng.choice([(1, 3), (4, 15), (15, 60), (30, 120)])), rng.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<td>{}</td>", "<pre>{}</pre>", '<p><a href="/x">{}</a></p>'])))
        if rng.random() < 0.12:
            parts.append(boilerplate(rng.choice(["advert", "side", "form", "notice"])))
    if rng.random() < 0.2:
        parts.append(boilerplate("comments"))
    before = [boilerplate(k) for k in ("notice", "top", "menu", "advert", "side", "form") if rng.random() < 0.45]
    after = [boilerplate(k) for k in ("comments", "side", "advert", "notice", "form", "bottom") if rng.random() < 0.45]
    rng.shuffle(before)
    wrap = rng.choice([("", ""), ("", ""), ("<div>", "</div>"), ('<div id="wrapper" class="container">', "</div>")])
    return f"<html><head><title>{words(2, 8)}</title></head><body>{''.join(before)}{wrap[0]}{start}{''.join(parts)}{end}{''.join(after)}{wrap[1]}</body></html>", main
