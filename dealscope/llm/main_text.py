"""Extract the main text of web pages with a recurrent block labeller.

A page becomes a sequence of text blocks.  Each block is described by hashed
vectors of its tag path (tags, classes, ids) and of its words, and a bidirectional
LSTM labels all blocks of a page together, so each decision sees the
whole page.  The network is trained on pages built from templates, where
every block's role is known.  Many of these name their parts in unknown or misleading
ways or not at all, so lengths, links and neighbouring blocks must decide there.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PATH_SIZE = 96
WORD_SIZE = 16
INPUTS = PATH_SIZE + WORD_SIZE + 3
UNITS = 16
TRAIN_PAGES = 1500
EPOCHS = 12

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr canvas object".split())
# Formulas stand inside sentences.
INLINE |= frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never page text.
HIDDEN = frozenset("script style noscript template svg iframe textarea title".split())
FOREIGN = frozenset(("svg", "math"))  # unlike other tags, these can close themselves
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article aside nav header footer main form body blockquote td th li".split())


@dataclass
class Block:
    """Text between two block boundaries, white space collapsed, with the tags it stands in."""

    path: tuple[str, ...]
    text: str
    link_share: float = 0.0


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order.  Broken markup is read leniently: stray end tags are ignored, open tags end with their parent."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            blocks.append(Block(tuple(label for _, label in stack), text, min(1.0, linked / max(len(raw), 1))))
        parts.clear()
        linked = 0

    while True:
        match = TOKEN.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text)
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            flush()
        if match[1]:
            places = [i for i, (name, _) in enumerate(stack) if name == tag]
            if places:
                del stack[places[-1] :]
        elif tag in FOREIGN and match[3].endswith("/"):
            continue
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            ends = CLOSES.get(tag, set()) | (set() if tag in INLINE else {"p"})
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES:
                    break
            names = " ".join("".join(m) for m in NAMES.findall(match[3])).lower() if match[3] else ""
            stack.append((tag, f"{tag} {names}" if names else tag))
    flush()
    return blocks


def _hashed(tokens: Iterable[str], size: int) -> np.ndarray:
    vector = np.zeros(size, dtype=np.float32)
    for token in tokens:
        code = zlib.crc32(token.encode())
        vector[code % size] += 1 if code & 1 << 20 else -1
    return vector


@dataclass
class Features:
    """Block vectors; tag paths repeat, so theirs are kept."""

    paths: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)

    def __call__(self, blocks: list[Block]) -> np.ndarray:
        rows = np.zeros((len(blocks), INPUTS), dtype=np.float32)
        for row, block in zip(rows, blocks, strict=True):
            path = self.paths.get(block.path)
            if path is None:
                tokens = [t for label in block.path for t in re.split(r"[\s_-]+", label) if t not in INLINE]
                path = _hashed(tokens, PATH_SIZE)
                if len(self.paths) < 10_000:
                    self.paths[block.path] = path
            words = block.text.split()
            row[:PATH_SIZE] = path
            row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = _hashed(set(words), WORD_SIZE) / len(words)
            row[-3:] = np.log1p(len(words)) / 4, block.link_share, block.text[-1] in ".!?"
        return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of both directions and of the output."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray

    @staticmethod
    def fresh(seed: int) -> Labeller:
        rng = np.random.default_rng(seed)
        gates = [rng.normal(0, 0.15, (INPUTS + UNITS + 1, 4 * UNITS)).astype(np.float32) for _ in range(2)]
        return Labeller(*gates, rng.normal(0, 0.15, 2 * UNITS + 1).astype(np.float32))

    @staticmethod
    def walk(weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of (pages, steps, inputs); masked steps leave the state as it is."""
        pages, steps, _ = inputs.shape
        state, cell = np.zeros((pages, UNITS), np.float32), np.zeros((pages, UNITS), np.float32)
        states, memory = np.zeros((pages, steps, UNITS), np.float32), []
        ones = np.ones((pages, 1), np.float32)
        for t in range(steps):
            seen = np.concatenate([inputs[:, t], state, ones], axis=1)
            gates = seen @ weights
            take, forget, show = (_sigmoid(gates[:, k * UNITS : (k + 1) * UNITS]) for k in range(3))
            new = np.tanh(gates[:, 3 * UNITS :])
            live = mask[:, t : t + 1]
            memory.append((seen, take, forget, show, new, cell, live))
            cell = live * (forget * cell + take * new) + (1 - live) * cell
            state = live * show * np.tanh(cell) + (1 - live) * state
            states[:, t] = state
        return states, memory

    @staticmethod
    def unwalk(weights: np.ndarray, memory: list, slopes: np.ndarray) -> np.ndarray:
        """Gradient of ``weights`` from the slopes of all states."""
        total = np.zeros_like(weights)
        to_state = to_cell = np.zeros_like(slopes[:, 0])
        for t in range(len(memory) - 1, -1, -1):
            seen, take, forget, show, new, before, live = memory[t]
            to_state = to_state + slopes[:, t]
            squashed = np.tanh(forget * before + take * new)
            inner = to_cell * live + to_state * live * show * (1 - squashed**2)
            gates = np.concatenate([inner * new * take * (1 - take), inner * before * forget * (1 - forget), to_state * live * squashed * show * (1 - show), inner * take * (1 - new**2)], axis=1)
            total += seen.T @ gates
            to_cell = inner * forget + to_cell * (1 - live)
            to_state = (gates @ weights.T)[:, INPUTS : INPUTS + UNITS] + to_state * (1 - live)
        return total

    def states(self, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, first = self.walk(self.forward, inputs, mask)
        behind, second = self.walk(self.backward, inputs[:, ::-1], mask[:, ::-1])
        return np.concatenate([ahead, behind[:, ::-1], np.ones((*mask.shape, 1), np.float32)], axis=2), first, second

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text.  Pages of like length run together."""
        result: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, min(256, 20_000 // longest)) :]
            del order[-len(some) :]
            inputs, mask = _padded([pages[i] for i in some])
            score = self.states(inputs, mask)[0] @ self.out
            for i, row in zip(some, score, strict=True):
                result[i] = row[: len(pages[i])] > 0
        return result


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.zeros((len(pages), max(map(len, pages)), INPUTS), dtype=np.float32)
    mask = np.zeros(inputs.shape[:2], dtype=np.float32)
    for i, page in enumerate(pages):
        inputs[i, : len(page)], mask[i, : len(page)] = page, 1
    return inputs, mask


# Parts of the template pages: how they open and close, and the longest block they hold.
CONTENT = ("<article>|</article>", "<main>|</main>", "<main><article>|</article></main>", '<div class="content">|</div>', '<div id="main-content">|</div>', '<div class="post-body">|</div>', '<div class="article-text">|</div>', '<section class="story">|</section>')
CLUTTER = (
    "<nav>|</nav>", "<header>|</header>", "<footer>|</footer>", "<aside>|</aside>", "<form>|</form>", '<div class="ad">|</div>', '<div class="ads banner">|</div>', '<div class="advert">|</div>',
    '<div class="sponsored">|</div>', '<div class="promo">|</div>', '<div class="sidebar">|</div>', '<div class="menu">|</div>', '<div id="nav">|</div>', '<ul class="breadcrumb">|</ul>', '<div class="cookie-notice">|</div>',
    '<div class="notice">|</div>', '<div class="cookie-banner consent">|</div>', '<div class="newsletter subscribe">|</div>', '<div class="related">|</div>', '<div class="share social">|</div>',
    '<div class="header">|</div>', '<div id="footer">|</div>', '<div class="popup modal">|</div>', '<div class="login">|</div>',
    '<section class="comments">|</section>', '<div id="comments">|</div>', '<div class="comment">|</div>', '<ol class="comment-list">|</ol>',
)


# Names around whole pages, which say nothing about the blocks inside.
AROUND = ("", "", "", "page", "has-sidebar", "header-fixed menu-open", "content", "main wrapper", "no-comments", "article-page", "site footer-bottom")
UNNAMED = 0.4  # share of pages whose parts have no telling names


def template_pages(count: int, seed: int = 3, unnamed: float = UNNAMED) -> list[tuple[str, list[bool]]]:
    """Made-up pages with the role of every block.

    On the share ``unnamed`` of them, parts stand in plain containers or under random names.  The
    article then is running text, and what surrounds it is links and scraps of a few words.
    """
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(count):
        roles: list[bool] = []
        plain = rng.random() < unnamed

        def word() -> str:
            return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9)))

        def sentence(most: int, least: int = 1, ends: tuple[str, ...] = (".", "", "!", ".")) -> str:
            return (" ".join(word() for _ in range(rng.integers(least, most)))).capitalize() + str(rng.choice(ends))

        def container() -> list[str]:
            tag = rng.choice(["div", "div", "section"])
            return [f"<{tag}>" if rng.random() < 0.5 else f'<{tag} class="{word()} {word()}">', f"</{tag}>"]

        def scraps() -> str:
            opening, closing = container()
            n = int(rng.integers(1, 9))
            roles.extend([False] * n)
            shape = str(rng.choice(['<li><a href="/x">{}</a></li>', '<div><a href="/x">{}</a></div>', '<p><a href="/x">{}</a></p>', "<div>{}</div>", "<p>{}</p>"]))
            most = 10 if "<a" in shape else 4
            return opening + "".join(shape.format(sentence(most, ends=("",))) for _ in range(n)) + closing

        def clutter() -> str:
            if plain and rng.random() < 0.8:
                return scraps()
            opening, closing = str(rng.choice(CLUTTER)).split("|")
            n = int(rng.integers(1, 7))
            roles.extend([False] * n)
            shape = rng.choice(['<li><a href="/x">{}</a></li>', "<p>{}</p>", "<div>{}</div>", "{}<br>", "<h3>{}</h3>"])
            return opening + "".join(str(shape).format(sentence(int(rng.choice([3, 12, 40])))) for _ in range(n)) + closing

        def article() -> str:
            opening, closing = container() if plain else str(rng.choice(CONTENT)).split("|")
            out = [opening]
            text = str(rng.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]))
            verse = not plain and rng.random() < 0.2  # many short lines, as in verse or dialogue
            for n in range(int(rng.integers(10, 40) if verse else rng.integers(1, 14))):
                if rng.random() < (0.02 if verse else 0.08):
                    out.append(clutter())
                roles.append(True)
                if plain:
                    heading = rng.random() < (0.6 if n == 0 else 0.1)
                    if heading:
                        out.append(str(rng.choice(["<h1>{}</h1>", "<h2>{}</h2>"])).format(sentence(9, ends=("",))))
                        roles.append(True)
                    out.append(text.format(sentence(int(rng.choice([12, 30, 80])), least=5, ends=(".", ".", "!", "?"))))
                    continue
                shape = "<h1>{}</h1>" if n == 0 and rng.random() < 0.8 else rng.choice(["<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>"])
                out.append(str(shape).format(sentence(4 if verse else int(rng.choice([3, 15, 80])))))
            return "".join(out) + closing

        before = "".join(clutter() for _ in range(rng.integers(0, 4)))
        main = article()
        after = "".join(clutter() for _ in range(rng.integers(0, 4)))
        around = str(rng.choice(AROUND))
        opening, closing = (f'<div class="{around}">', "</div>") if around else ("", "")
        pages.append((f"<html><body>{opening}{before}{main}{after}{closing}</body></html>", roles))
    return pages


def train(pages: int = TRAIN_PAGES, epochs: int = EPOCHS, seed: int = 3) -> Labeller:
    """Fit the labeller on template pages."""
    features, data = Features(), []
    for page, roles in template_pages(pages, seed):
        blocks = blocks_of(page)
        if len(blocks) == len(roles):
            data.append((features(blocks), np.array(roles, dtype=np.float32)))
    net, rng, step = Labeller.fresh(seed), np.random.default_rng(seed), 0
    names = ("forward", "backward", "out")
    mean, square = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for epoch in range(epochs):
        # Pages of like length learn together, as all are filled up to the longest.
        order = sorted(rng.permutation(len(data)).tolist(), key=lambda i: len(data[i][0]) // 4)
        for begin in rng.permutation(np.arange(0, len(order), 25)):
            some = [data[i] for i in order[begin : begin + 25]]
            inputs, mask = _padded([x for x, _ in some])
            wanted = np.zeros_like(mask)
            for row, (_, roles) in zip(wanted, some, strict=True):
                row[: len(roles)] = roles
            states, first, second = net.states(inputs, mask)
            error = (_sigmoid(states @ net.out) - wanted) * mask / mask.sum()
            back = error[:, :, None] * net.out
            slopes = {
                "forward": net.unwalk(net.forward, first, back[:, :, :UNITS]),
                "backward": net.unwalk(net.backward, second, back[:, ::-1, UNITS : 2 * UNITS]),
                "out": np.tensordot(error, states, axes=2),
            }
            step += 1
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = 0.01 * (1 - 0.9 * epoch / epochs) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                setattr(net, name, (getattr(net, name) - move).astype(np.float32))
    return net


def extract_main_text(pages: DataFrame, net: Labeller | None = None) -> DataFrame:
    """Main text of every page, one block per line.

    Needs ``html``.  Returns one row per input row: ``row`` (the input row
    without its html, as a struct, so no column name can clash) and ``text``.  Null or
    empty html, and pages without main text, give an empty text.  Character
    references are decoded; white space inside a block becomes one space.
    """
    net = net or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [blocks_of(page or "") for page in part.column("html").to_pylist()]
                chosen = net.label([features(blocks) for blocks in found])
                texts = ["\n".join(b.text for b, main in zip(blocks, keep, strict=True) if main) for blocks, keep in zip(found, chosen, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != "html"]).alias("row"), "html")
    return rows.mapInArrow(run, StructType([StructField("row", rows.schema["row"].dataType), StructField("text", StringType())]))
