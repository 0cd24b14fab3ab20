"""Labelled web pages of many layouts, generated to train the main-text classifier.

The pages are made up from a seeded random grammar: an article in one of many
containers, surrounded by menus, adverts, notices, forms, comments and other
parts that readers skip.  Blocks of the main text carry ``data-main``.
"""

from __future__ import annotations

import random

_ARTICLE = [
    "<article>", '<main role="main">', '<div class="post">', '<div class="entry-content">', '<div id="content">',
    '<section class="article-body">', '<div class="story">', '<div class="text">', "<div>", '<div class="c-{n}">',
    '<td width="60%">', '<section class="x{n}">', '<div class="main-column">', "<main>", '<div itemprop="articleBody">',
]
_WRAPPER = ["", "", '<div id="page">', '<div class="container">', '<div class="wrap-{n}">', "<main>", '<div class="layout"><div class="row">']


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abdeghiklmnoprstuvz", k=rng.randint(1, 10))) for _ in range(rng.randint(low, high))]
    return " ".join(w + rng.choice([".", ",", "?"]) if rng.random() < 0.12 else w for w in words)


def _links(rng: random.Random, low: int, high: int) -> str:
    return "".join(f'<li><a href="/{i}">{_words(rng, 1, 4)}</a></li>' for i in range(rng.randint(low, high)))


def _boilerplate(rng: random.Random) -> str:
    """One part that does not belong to the main text."""
    tag = rng.choice(["div", "section", "div"])
    words, links = (lambda a, b: _words(rng, a, b)), (lambda a, b: _links(rng, a, b))
    name = lambda *names: f'{rng.choice(["class", "id"])}="{rng.choice(names)}"'
    return rng.choice(
        [
            lambda: f"<nav><ul>{links(3, 10)}</ul></nav>",
            lambda: f"<{tag} {name('menu', 'main-nav', 'breadcrumbs', 'pagination')}><ul>{links(2, 9)}</ul></{tag}>",
            lambda: f"<ul>{links(4, 12)}</ul>",
            lambda: f"<header><h1>{words(1, 4)}</h1><p>{words(3, 10)}</p></header>",
            lambda: f"<{tag} {name('site-header', 'masthead', 'topbar')}><p>{words(1, 8)}</p></{tag}>",
            lambda: f"<aside><h3>{words(1, 4)}</h3><p>{words(5, 60)}</p><ul>{links(0, 6)}</ul></aside>",
            lambda: f"<{tag} {name('sidebar', 'widget', 'right-rail', 'related-posts', 'recommended')}><h4>{words(1, 4)}</h4><p>{words(3, 50)}</p><ul>{links(0, 6)}</ul></{tag}>",
            lambda: f"<{tag} {name('ad', 'ads', 'advert', 'sponsored', 'promo-box', 'ad-slot', 'banner')}>{words(2, 40)}</{tag}>",
            lambda: f"<{tag} {name('ad', 'advertisement', 'sponsor')}><p>{words(2, 40)}</p><p>{words(2, 20)}</p></{tag}>",
            lambda: f"<{tag} {name('cookie-notice', 'consent', 'gdpr', 'notice', 'popup', 'cookie-banner', 'alert')}><p>{words(5, 50)}</p></{tag}>",
            lambda: f"<{tag} {name('newsletter', 'subscribe', 'signup-box', 'paywall')}><h3>{words(2, 5)}</h3><p>{words(4, 30)}</p></{tag}>",
            lambda: f"<form><p>{words(2, 15)}</p><label>{words(1, 3)}</label><input></form>",
            lambda: f"<{tag} {name('comments', 'disqus', 'comment-list', 'discussion')}><h3>{words(1, 3)}</h3>"
            + "".join(f"<{t}>{words(3, 80)}</{t}>" for t in rng.choices(["p", "div", "li"], k=rng.randint(1, 7)))
            + f"</{tag}>",
            lambda: f'<section id="comments"><ol>'
            + "".join(f'<li class="comment"><b>{words(1, 2)}</b><p>{words(3, 90)}</p></li>' for _ in range(rng.randint(1, 6)))
            + "</ol></section>",
            lambda: f"<{tag} {name('share', 'social-links', 'follow-us')}><a>{words(1, 2)}</a> <a>{words(1, 2)}</a></{tag}>",
        ]
    )()


def _footer(rng: random.Random) -> str:
    inner = f"&copy; {_words(rng, 2, 30)}" if rng.random() < 0.6 else f"<p>{_words(rng, 3, 30)}</p><ul>{_links(rng, 0, 8)}</ul>"
    return rng.choice(["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="site-footer"><div>{}</div></div>']).format(inner)


def _block(rng: random.Random) -> str:
    """One block of the main text; now and then very short, linked or unclosed."""
    length = rng.choice([(1, 4), (5, 30), (30, 120), (60, 200)])
    text = _words(rng, *length)
    if rng.random() < 0.2:
        text = f"<b>{text}<br>"
    if rng.random() < 0.2:
        text += f' <a href="/x">{_words(rng, 1, 4)}</a> {_words(rng, 1, 12)}'
    kind = rng.random()
    if kind < 0.08:
        return "<ul data-main=1>" + "".join(f"<li data-main=1>{_words(rng, 1, 25)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>"
    if kind < 0.14:
        return f"<blockquote data-main=1><p data-main=1>{text}</p></blockquote>"
    if kind < 0.22:
        return f"<h{rng.randint(2, 4)} data-main=1>{_words(rng, 1, 9)}</h2>"
    if kind < 0.26:
        return f"<table data-main=1><tr data-main=1><td data-main=1>{_words(rng, 1, 5)}</td><td data-main=1>{_words(rng, 1, 9)}</td></tr></table>"
    if kind < 0.30:
        return f"<pre data-main=1>{text}</pre>" if kind < 0.28 else f"<div data-main=1>{text}</div>"
    return f"<p data-main=1>{text}" + "</p>" * (rng.random() < 0.8)


def page(rng: random.Random) -> str:
    """One page with its main text marked."""
    fill = lambda template: template.format(n=rng.randint(1, 99))
    around = lambda most: "".join(_boilerplate(rng) for _ in range(rng.randint(0, most)))
    opening, wrapper = fill(rng.choice(_ARTICLE)), fill(rng.choice(_WRAPPER))
    table = ("<table><tr>", "</tr></table>") if opening.startswith("<td") else ("", "")
    heading = f"<h1 data-main=1>{_words(rng, 1, 12)}</h1>" * (rng.random() < 0.85)
    if rng.random() < 0.15 and heading:
        heading = f"<header data-main=1>{heading}</header>"
    body = [_block(rng) for _ in range(rng.choice([1, 2, 4, 8, 16]))]
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        body.insert(rng.randint(0, len(body)), _boilerplate(rng))
    tag = opening[1:].split(">")[0].split()[0]
    article = f"{table[0]}{opening}{heading}{''.join(body)}</{tag}>{table[1]}"
    closing = "".join(f"</{t.split()[0]}>" for t in wrapper.replace(">", "").split("<")[:0:-1])
    inner = f"{around(3)}{article}{around(3)}"
    footer = _footer(rng) if rng.random() < 0.9 else ""
    return f"<html><body>{around(3)}{wrapper}{inner}{closing}{footer}</body></html>"
