"""Main text of web pages, by a recurrent labeller of page blocks.

A page is a sequence of blocks, each with the elements around it and its words.
A bidirectional LSTM reads the whole sequence and tells for every block whether
it belongs to the article. It learns from practice pages that are laid out here
in many ways, so that for each of their blocks the answer is known.
"""

from __future__ import annotations

import random
import re
import zlib
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.batches import row_slices, with_columns
from tidewater.llm.words import split_words

# Elements that do not begin a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object svg math canvas".split())
# An element that ends where another of its kind begins.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
TRAITS = 4096
WIDTH, HIDDEN = 16, 16


class _Blocks(HTMLParser):
    """Collects ``(element path, text)`` of every block with text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.unseen, self.found, self.text = 0, [], []

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((" ".join(name for _, name in self.open), text))
        self.text = []

    def pop_to(self, at: int):
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.flush()
        ends = CLOSED_BY.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ends:
                self.pop_to(at)
                break
            if self.open[at][0] not in ("p", "dt", "dd", "td", "th", "option"):
                break
        if tag == "body":
            self.pop_to(0)
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag}.{'.'.join(re.findall('[a-z]+', named.lower()))}" if named else tag))
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.pop_to(at)
                break

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)


def blocks(html: str) -> list[tuple[str, str]]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


# What practice pages call the parts around an article, and the article itself.
AROUND = {
    "top": "header header.site div.header div.masthead div.banner nav nav.main div.nav div.menu ul.menu div.breadcrumb div.topbar div.cookie.notice div.notice div.alert div.consent div.logo",
    "beside": "aside aside.sidebar div.sidebar div.widget div.related div.ad div.ads div.advert div.advertisement div.sponsored div.promo div.share div.social div.toc section.related form form.search form.newsletter div.newsletter div.subscribe div.popup",
    "after": "div.comments section.comments div.comment ol.comments ul.comment.list div.disqus div.replies div.respond form.comment div.related div.pagination div.tags div.author.bio",
    "bottom": "footer footer.site div.footer div.copyright div.legal div.links nav.footer ul.links",
}
ARTICLE = "article article.post main div.content div.article div.post div.entry.content div.story div.text div.body section.article div.main div.article.body td.content section"
SAID = "home menu search login subscribe share copyright rights reserved privacy terms cookies accept reply comments related advertisement sponsored newsletter contact about next previous".split()


def practice_page(dice: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it is article text."""
    html, answers = [], []
    word = lambda: "".join(dice.choice("aeioubcdfghlmnprst") for _ in range(dice.randint(2, 9)))

    def block(tag: str | None, main: bool, low: int, high: int):
        words = [word() for _ in range(dice.randint(low, high))]
        if not main and dice.random() < 0.3:
            words[0] = dice.choice(SAID)
        html.append(f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words))
        answers.append(main)

    def part(name: str, fill):
        tag, *names = name.split(".")
        named = f' {dice.choice(["class", "class", "id"])}="{"-".join(names)}"' if names else ""
        html.append(f"<{tag}{named}>")
        fill()
        html.append(f"</{tag}>")

    def around(kind: str):
        def fill():
            if dice.random() < 0.4:
                return block(None, False, 1, dice.choice([6, 15, 60]))
            for _ in range(dice.choice([1, 1, 2, 4, 7])):
                if dice.random() < 0.5:
                    block("li", False, 1, 4)
                else:
                    block(dice.choice(["p", "div", "h3", "p"]), False, 1, dice.choice([6, 15, 60]))
        part(dice.choice(AROUND[kind].split()), fill)

    def article():
        if dice.random() < 0.05:
            return block(None, True, 5, 120)
        if dice.random() < 0.8:
            block(dice.choice(["h1", "h1", "h2"]), True, 2, 14)
        for _ in range(dice.randint(1, 12)):
            block(dice.choice(["p"] * 8 + ["h2", "h3", "blockquote", "li", "pre", "div"]), True, 1, dice.choice([5, 30, 120]))
            if dice.random() < 0.08:
                around(dice.choice(["beside", "beside", "top"]))
        if dice.random() < 0.15:
            around("after")

    def some(kind: str, most: int):
        for _ in range(dice.randint(0, most)):
            around(kind)

    html.append("<html><body>")
    some("top", 3)
    some("beside", 2)
    wrap = dice.random() < 0.3
    html.append("<div>" if wrap else "")
    part(dice.choice(ARTICLE.split()), article)
    some("after", 2)
    html.append("</div>" if wrap else "")
    some("beside", 1)
    some("bottom", 2)
    return "".join(html), answers


class Labeller(NamedTuple):
    traits: np.ndarray  # what each hashed trait of a block adds to its vector
    gates: np.ndarray  # [direction, input and state, 4 * HIDDEN]
    bias: np.ndarray
    out: np.ndarray


def _trait(name: str) -> int:
    return zlib.crc32(name.encode()) % (TRAITS // 2)


def describe(pages: list[list[tuple[str, str]]], known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traits of all blocks end to end: hashed trait, its weight, and its block.

    The element path gives the names of its elements, the innermost marked; the text
    gives its words, which share one unit of weight, and its length.
    """
    flat = [b for page in pages for b in page]
    traits, weights, owners = [], [], []
    for k, (path, text) in enumerate(flat):
        own = known.get(path)
        if own is None:
            names = path.split(" ")
            parts = {x for n in names for x in n.split(".")} | {f"at {x}" for x in names[-1].split(".")} | {f"in {x}" for n in names[-2:-1] for x in n.split(".")}
            own = known[path] = np.array(sorted(_trait(x) for x in parts))
        traits.append(np.append(own, _trait(f"length {min(9, len(text).bit_length())}")))
        weights.append(np.ones(len(own) + 1))
        owners.append(np.full(len(own) + 1, k))
    words = split_words(pa.array([t for _, t in flat], pa.string()))
    sizes = np.diff(words.bounds)
    traits.append((words.hashes % np.uint64(TRAITS // 2)).astype(np.int64) + TRAITS // 2)
    weights.append(np.repeat(1 / np.maximum(1, sizes), sizes))
    owners.append(np.repeat(np.arange(len(flat)), sizes))
    return np.concatenate(traits), np.concatenate(weights), np.concatenate(owners)


def _sums(rows: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    order = np.argsort(owners, kind="stable")
    names, first = np.unique(owners[order], return_index=True)
    out = np.zeros((n, rows.shape[1]))
    if len(names):
        out[names] = np.add.reduceat(rows[order], first)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(gates: np.ndarray, bias: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one LSTM over ``x[time, page]``."""
    state, cell, states, kept = np.zeros((x.shape[1], HIDDEN)), np.zeros((x.shape[1], HIDDEN)), [], []
    for now in x:
        both = np.concatenate([now, state], axis=1)
        z = both @ gates + bias
        open_, hold, tell = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        new, before = np.tanh(z[:, 3 * HIDDEN :]), cell
        cell = hold * cell + open_ * new
        state = tell * np.tanh(cell)
        states.append(state)
        kept.append((both, open_, hold, tell, new, before, cell))
    return np.stack(states), kept


def _back(gates: np.ndarray, kept: list, up: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of an LSTM's gates, bias and input from those of its states."""
    d_gates, d_bias, d_x = np.zeros_like(gates), np.zeros(gates.shape[1]), np.zeros((*up.shape[:2], WIDTH))
    d_state, d_cell = np.zeros(up.shape[1:]), np.zeros(up.shape[1:])
    for t in range(len(kept) - 1, -1, -1):
        both, open_, hold, tell, new, before, cell = kept[t]
        d_state, flat = d_state + up[t], np.tanh(cell)
        d_cell = d_cell + d_state * tell * (1 - flat * flat)
        z = np.concatenate([d_cell * new * open_ * (1 - open_), d_cell * before * hold * (1 - hold), d_state * flat * tell * (1 - tell), d_cell * open_ * (1 - new * new)], axis=1)
        d_gates += both.T @ z
        d_bias += z.sum(axis=0)
        inner = z @ gates.T
        d_x[t], d_state, d_cell = inner[:, :WIDTH], inner[:, WIDTH:], d_cell * hold
    return d_gates, d_bias, d_x


def _lay_out(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Time from the start, time from the end, and page of every block."""
    page = np.repeat(np.arange(len(sizes)), sizes)
    ahead = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ahead, sizes[page] - 1 - ahead, page


def _run(model: Labeller, described: tuple, sizes: np.ndarray):
    traits, weights, owners = described
    vectors = _sums(model.traits[traits] * weights[:, None], owners, int(sizes.sum()))
    *times, page = _lay_out(sizes)
    states, kept = [], []
    for k, time in enumerate(times):
        x = np.zeros((int(sizes.max()), len(sizes), WIDTH))
        x[time, page] = vectors
        told, values = _read(model.gates[k], model.bias[k], x)
        states.append(told[time, page])
        kept.append(values)
    joined = np.concatenate([*states, np.ones((len(page), 1))], axis=1)
    return _sigmoid(joined @ model.out), joined, kept, times, page


def train(pages: int = 1000, rounds: int = 6, seed: int = 5) -> Labeller:
    """Learn from ``pages`` practice pages (Adam, 50 pages a step)."""
    dice, random_ = random.Random(seed), np.random.default_rng(seed)
    known: dict[str, np.ndarray] = {}
    made = [practice_page(dice) for _ in range(pages)]
    small = lambda *shape: random_.standard_normal(shape) * 0.2
    model = Labeller(np.zeros((TRAITS, WIDTH)), small(2, WIDTH + HIDDEN, 4 * HIDDEN), np.zeros((2, 4 * HIDDEN)), small(2 * HIDDEN + 1))
    mean, power = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    groups = [made[k : k + 50] for k in range(0, pages, 50)]
    ready = []
    for group in groups:
        found = [blocks(html) for html, _ in group]
        ready.append((describe(found, known), np.array([len(f) for f in found]), np.concatenate([a for _, a in group])))
    for turn in range(1, rounds * len(ready) + 1):
        described, sizes, answers = ready[turn % len(ready)]
        said, joined, kept, times, page = _run(model, described, sizes)
        wrong = (said - answers) / len(answers)
        up, vectors = np.outer(wrong, model.out), np.zeros((len(page), WIDTH))
        grads = [np.zeros_like(x) for x in model]
        grads[3] = joined.T @ wrong
        for k, time in enumerate(times):
            states = np.zeros((int(sizes.max()), len(sizes), HIDDEN))
            states[time, page] = up[:, k * HIDDEN : (k + 1) * HIDDEN]
            grads[1][k], grads[2][k], inner = _back(model.gates[k], kept[k], states)
            vectors += inner[time, page]
        traits, weights, owners = described
        grads[0] = _sums(vectors[owners] * weights[:, None], traits, TRAITS)
        for x, g, m, p in zip(model, grads, mean, power):
            m += 0.1 * (g - m)
            p += 0.01 * (g * g - p)
            x -= 0.02 * (1 - 0.9 * turn / (rounds * len(ready))) * (m / (1 - 0.9**turn)) / (np.sqrt(p / (1 - 0.99**turn)) + 1e-8)
    return model


def article_texts(model: Labeller, html: list[str], known: dict[str, np.ndarray]) -> list[str]:
    """The blocks of each page that the labeller takes for its article, a line each."""
    pages = [blocks(h) for h in html]
    out = [""] * len(pages)
    order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
    for group in (order[k : k + 128] for k in range(0, len(order), 128)):
        own = [pages[k] for k in group]
        sizes = np.array([len(p) for p in own])
        chosen = np.split(_run(model, describe(own, known), sizes)[0] > 0.5, np.cumsum(sizes)[:-1])
        for k, page, keep in zip(group, own, chosen):
            out[k] = "\n".join(text for (_, text), yes in zip(page, keep) if yes)
    return out


def extract(pages: DataFrame, model: Labeller, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page, from its whole markup; empty for null or textless pages.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order. A column named ``out`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model))

    def run(html: pa.Array) -> list[pa.Array]:
        own, known = Labeller(*shared.value), {}
        return [pa.array([x for s in row_slices(html) for x in article_texts(own, [h or "" for h in html[s].to_pylist()], known)], pa.string())]

    return with_columns(pages, [html_col], {out: "string"}, run)
