"""Labelled web pages to train text extraction on, composed from common layouts.

The element that holds the main text has the attribute ``data-main``; what doesn't
belong to the text inside it has ``data-skip``.  All words on these pages are made up of
a short list, since only the structure matters.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part".split()

TOP = [
    '<nav><ul>{links}</ul></nav>', '<div class="menu">{links}</div>', '<ul id="breadcrumbs">{links}</ul>', '<header><h1>{short}</h1><p>{line}</p></header>',
    '<div id="header"><h2>{short}</h2>{links}</div>', '<div class="cookie-notice"><p>{line}</p><button>{short}</button></div>',
    '<div class="alert" role="alert">{line}</div>', '<div class="ad">{line}</div>', '<div class="banner"><p>{line}</p></div>',
    '<form class="search"><label>{short}</label><input><button>{short}</button></form>', '<div class="consent"><div><p>{para}</p></div></div>',
]
BOTTOM = [
    '<aside><h3>{short}</h3><ul>{links}</ul></aside>', '<aside><p>{para}</p></aside>', '<div class="sidebar"><h3>{short}</h3><p>{line}</p></div>',
    '<div id="sidebar" class="widget"><p>{para}</p></div>', '<section id="comments"><h2>{short}</h2><div class="comment"><p>{para}</p></div><div class="comment"><p>{line}</p></div></section>',
    '<ol class="comment-list"><li><p>{para}</p></li><li><p>{para}</p></li></ol>', '<div class="comments"><article class="comment"><p>{para}</p></article></div>',
    '<div class="replies"><p>{short}</p><p>{para}</p></div>', '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>', '<div class="promo sponsored"><p>{line}</p></div>',
    '<form><p>{line}</p><input><button>{short}</button></form>', '<div class="newsletter"><p>{line}</p><form><input></form></div>', '<div class="share social">{links}</div>',
]
END = ['<footer>&copy; {line}</footer>', '<footer><p>{line}</p><ul>{links}</ul></footer>', '<div id="footer"><p>{line}</p></div>', '<div class="copyright">{line}</div>', '']
AROUND = ['{0}', '<div id="page">{0}</div>', '<div class="wrapper"><div class="row">{0}</div></div>', '<main>{0}</main>']
MAIN = [
    '<article data-main>{0}</article>', '<article data-main><header><h1>{short}</h1></header>{0}</article>', '<main data-main>{0}</main>', '<div class="post-content" data-main>{0}</div>',
    '<div id="content" data-main>{0}</div>', '<section class="entry" data-main><div>{0}</div></section>', '<div data-main>{0}</div>',
    '<table><tr><td data-main>{0}</td></tr></table>', '<article data-main><div class="article-body">{0}</div></article>',
]
TEXT = ['<p>{para}</p>', '<p>{para}</p>', '<p>{para}</p>', '<p>{line}</p>', '<p>{short}</p>', '<h2>{short}</h2>', '<ul><li>{line}</li><li>{line}</li></ul>', '<blockquote><p>{para}</p></blockquote>', '<pre>{line}</pre>', '<p><b>{para}<br><p>{para}</p>', '<table><tr><td>{short}</td><td>{short}</td></tr></table>', '<div>{para}</div>']


def labelled_pages(count: int = 400, seed: int = 3) -> Iterator[str]:
    """``count`` pages, the same for the same ``seed``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high)))

    def filled(part: str) -> str:
        for name, new in (
            ("{links}", lambda: "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(2, 8)))),
            ("{short}", lambda: words(1, 4)), ("{line}", lambda: words(5, 14).capitalize() + "."),
            ("{para}", lambda: " ".join(words(6, 16).capitalize() + "." for _ in range(rng.randint(2, 8)))),
        ):
            while name in part:
                part = part.replace(name, new(), 1)
        return part

    for _ in range(count):
        body = [rng.choice(['<h1>{short}</h1>', '<h1>{line}</h1>', ''])] + rng.choices(TEXT, k=rng.randint(1, 12))
        if rng.random() < 0.4:  # something foreign within the article
            foreign = rng.choice(BOTTOM)
            body.insert(rng.randint(1, len(body)), foreign.replace(">", " data-skip>", 1))
        main = rng.choice(MAIN).replace("{0}", "".join(body))
        parts = [*rng.choices(TOP, k=rng.randint(1, 3)), main, *rng.choices(BOTTOM, k=rng.randint(0, 3))]
        yield f"<html><body>{filled(rng.choice(AROUND).replace('{0}', ''.join(parts)) + rng.choice(END))}</body></html>"
