"""Extracts the article from web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks. A bidirectional LSTM in numpy reads each
block's tag path and words as hashed vectors and labels it as article or not, knowing the
whole page before and after it. It is trained on pages that this module generates.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size

MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<comment_cut>\Z))"
    r"|<svg(?:\s(?:[^>\"'/]++|/(?!>)|\"[^\"]*\"|'[^']*')*+)?/>"
    r"|<(?P<skipped>script|style|noscript|template|title|svg|textarea|select)(?=[\s/>])[^>]*>"
    r".*?(?:</(?P=skipped)\s*>|(?P<element_cut>\Z))"
    r"|<(?P<closing>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements inside a line of text; all others end a block. VOID ones hold nothing.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time "
    "tt u var wbr label".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 3
PAGES_AT_ONCE = 256


def split_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of text in page order: the names on their tag path, the text, and its characters in links.

    Names are tags and the words of class, id and role. Character references are decoded, and white
    space becomes single spaces. A paragraph ends where the next block starts, closed or not.
    """
    page = page or ""
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(chain.from_iterable(names for _, names in stack)), text, linked))
        parts.clear()
        linked = 0

    # No tag ends after the last ">": what follows is text, unless a comment or script is still open.
    end = page.rfind(">") + 1
    cut = page.find("<!--", end)
    for match in MARKUP.finditer(page, 0, end):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if match["comment_cut"] is not None or match["element_cut"] is not None:
            cut = end
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["closing"]
        if tag in INLINE or not tag and not match["skipped"]:
            continue
        if tag == "br" or match["skipped"]:
            parts.append(" ")
            continue
        flush()
        if match["closing"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID:
            if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag == "li":
                stack.pop()
            own = " ".join(map("".join, NAMES.findall(match["attributes"]))).lower()
            stack.append((tag, (f"<{tag}>", *filter(None, re.split("[^a-z]+", own)))))
    parts.append(page[at:] if cut < 0 else page[at:cut])
    flush()
    return blocks


@functools.lru_cache(maxsize=100_000)
def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % size


def features(pages: list[list[tuple[tuple[str, ...], str, int]]]) -> np.ndarray:
    """Vectors of all blocks, page after page: hashed path, hashed words, length, links and place."""
    blocks = list(chain.from_iterable(pages))
    found = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    for row, (names, _, _) in zip(found, blocks):
        row[[_bucket(name, PATH_SIZE) for name in names]] = 1
    words = [text.lower().split() for _, text, _ in blocks]
    sizes = np.array([len(own) for own in words], dtype=np.int64)
    buckets = np.fromiter((_bucket(w, WORD_SIZE) for own in words for w in own), dtype=np.int64, count=sizes.sum())
    counts = np.bincount(np.repeat(np.arange(len(blocks)), sizes) * WORD_SIZE + buckets, minlength=len(blocks) * WORD_SIZE)
    found[:, PATH_SIZE:-3] = counts.reshape(-1, WORD_SIZE) / np.maximum(1, sizes)[:, None]
    found[:, -3] = np.log1p(sizes) / 5
    found[:, -2] = [min(1.0, linked / len(text)) for _, text, linked in blocks]
    found[:, -1] = np.concatenate([np.linspace(0, 1, len(page)) for page in pages]) if pages else 0
    return found


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page, with one output for each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            f"{name}{way}": value
            for way in (0, 1)
            for name, value in (
                ("input", draw(INPUTS, 4 * HIDDEN)), ("state", draw(HIDDEN, 4 * HIDDEN)),
                ("bias", np.zeros(4 * HIDDEN, dtype=np.float32)),
            )
        } | {"output": draw(2 * HIDDEN, 1), "direct": draw(INPUTS, 1) * 0, "shift": np.zeros(1, dtype=np.float32)}

    def run(self, inputs: np.ndarray, real: np.ndarray, keep: bool = False):
        """Log odds of steps x pages; ``real`` is 0 on padding, which leaves the state alone."""
        memory, outputs = [], []
        for way in (0, 1):
            order = range(len(inputs)) if way == 0 else range(len(inputs) - 1, -1, -1)
            projected = inputs @ self.weights[f"input{way}"] + self.weights[f"bias{way}"]
            state = cell = np.zeros((inputs.shape[1], HIDDEN), dtype=np.float32)
            output = np.zeros((*inputs.shape[:2], HIDDEN), dtype=np.float32)
            for step in order:
                gates = projected[step] + state @ self.weights[f"state{way}"]
                doors = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
                new = np.tanh(gates[:, 3 * HIDDEN :])
                let_in, forget, show = np.split(doors, 3, axis=1)
                before, mask = (state, cell), real[step][:, None]
                now = forget * cell + let_in * new
                cell = mask * now + (1 - mask) * cell
                state = mask * show * np.tanh(cell) + (1 - mask) * state
                output[step] = state
                if keep:
                    memory.append((way, step, before, let_in, forget, show, new, cell, mask))
            outputs.append(output)
        joined = np.concatenate(outputs, axis=2)
        odds = (joined @ self.weights["output"] + inputs @ self.weights["direct"] + self.weights["shift"])[:, :, 0]
        return (odds, joined, memory) if keep else odds

    def gradients(self, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through both directions."""
        odds, joined, memory = self.run(inputs, real, keep=True)
        miss = ((1 / (1 + np.exp(-odds)) - labels) * real / real.sum())[:, :, None]
        found = {name: np.zeros_like(value) for name, value in self.weights.items()}
        found["output"] = np.einsum("sph,spo->ho", joined, miss)
        found["direct"] = np.einsum("spi,spo->io", inputs, miss)
        found["shift"] = miss.sum(axis=(0, 1))
        to_output = miss @ self.weights["output"].T
        previous = None
        for way, step, (state, cell_before), let_in, forget, show, new, cell, mask in reversed(memory):
            if way != previous:
                from_state = from_cell = np.zeros_like(state)
                previous = way
            total = to_output[step][:, way * HIDDEN : (way + 1) * HIDDEN] + from_state
            curve = np.tanh(cell)
            in_cell = from_cell * mask + total * mask * show * (1 - curve**2)
            gates = np.concatenate(
                [
                    in_cell * new * let_in * (1 - let_in), in_cell * cell_before * forget * (1 - forget),
                    total * mask * curve * show * (1 - show), in_cell * let_in * (1 - new**2),
                ],
                axis=1,
            )
            found[f"input{way}"] += inputs[step].T @ gates
            found[f"state{way}"] += state.T @ gates
            found[f"bias{way}"] += gates.sum(axis=0)
            from_state = gates @ self.weights[f"state{way}"].T + total * (1 - mask)
            from_cell = in_cell * forget + from_cell * (1 - mask)
        return found


def _padded(vectors: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.zeros((max(sizes), len(sizes), vectors.shape[1]), dtype=np.float32)
    real = np.zeros(inputs.shape[:2], dtype=np.float32)
    for page, (size, end) in enumerate(zip(sizes, np.cumsum(sizes))):
        inputs[:size, page], real[:size, page] = vectors[end - size : end], 1
    return inputs, real


# Names that pages give to their parts. A name may be a tag, a class or an id.
ARTICLE_NAMES = "article main content post entry story text body-text article-body post-content".split()
OTHER_NAMES = {
    "nav": "nav menu navigation navbar breadcrumb topbar links".split(),
    "header": "header masthead banner site-header logo".split(),
    "aside": "aside sidebar widget related recommended trending".split(),
    "div": "ad ads advert sponsor promo notice cookie consent alert newsletter popup share social".split(),
    "form": "form search login signup subscribe".split(),
    "section": "comments comment replies discussion reader-comments disqus".split(),
    "footer": "footer site-footer copyright legal bottom".split(),
}


def generate_page(rng: random.Random) -> str:
    """A made-up page. Every block of its article starts with the letter q, which no other does."""
    word = lambda: "".join(rng.choices("etaoinsrhldcumfpgwybvk", k=rng.randint(1, 9)))

    def words(low: int, high: int) -> str:
        size = rng.randint(low, high)
        # Some texts repeat a word or are full of marks.
        pool = [word() for _ in range(rng.choice([1, 3]))] if rng.random() < 0.15 else [word() for _ in range(size)]
        marks = rng.choice(["", "", "", "", " |", "***", "!!", ","])
        return " ".join(rng.choice(pool) + marks for _ in range(size)) if size else ""

    def wrap(name: str, inner: str) -> str:
        if rng.random() < 0.4 and name in ("article", "main", "nav", "header", "aside", "form", "footer"):
            return f"<{name}>{inner}</{name}>"
        tag = rng.choice(["div", "div", "section"])
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'

    def other(kind: str) -> str:
        name = rng.choice([kind, *OTHER_NAMES[kind]]) if kind not in ("div", "section") else rng.choice(OTHER_NAMES[kind])
        if kind in ("nav", "footer", "aside") and rng.random() < 0.6:
            items = "".join(f'<li><a href="/{word()}">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 8)))
            return wrap(name, f"<ul>{items}</ul>" + (words(2, 9) if rng.random() < 0.3 else ""))
        if rng.random() < 0.5:
            return wrap(name, words(1, 30))
        return wrap(name, "".join(f"<p>{words(2, 50)}</p>" for _ in range(rng.randint(1, 5))))

    parts = [f"<h1>q{words(1, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(0, 12)):
        tag = rng.choices(["p", "h2", "li", "blockquote", "pre", "td"], [12, 2, 1, 1, 0.5, 0.5])[0]
        text = f"q{words(0, 60)}"
        text = {"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>")
        parts.append(text)
        if rng.random() < 0.12:
            parts.append(other(rng.choice(["div", "aside", "form"])))
    article = "".join(parts) or f"<p>q{words(1, 40)}</p>"
    if rng.random() < 0.05:
        return rng.choice([article, f"<body>{article}</body>", f"q{words(0, 60)}"])
    if rng.random() < 0.9:
        article = wrap(rng.choice(["article", "article", *ARTICLE_NAMES]), article)
    before = [other(kind) for kind in ("header", "nav", "div", "aside") if rng.random() < 0.5]
    after = [other(kind) for kind in ("section", "aside", "div", "form", "footer") if rng.random() < 0.5]
    rng.shuffle(before)
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>"


@functools.cache
def train(pages: int = 2000, rounds: int = 6, seed: int = 5) -> BlockLabeller:
    """Fits the labeller on generated pages with the Adam method."""
    rng = random.Random(seed)
    made = [split_blocks(generate_page(rng)) for _ in range(pages)]
    labels = [[float(text[0] == "q") for _, text, _ in page] for page in made]
    model = BlockLabeller()
    mean = {name: 0.0 for name in model.weights}
    square = dict(mean)
    step = 0
    for _ in range(rounds):
        order = rng.sample(range(pages), pages)
        for start in range(0, pages, 32):
            chosen = order[start : start + 32]
            sizes = [len(made[i]) for i in chosen]
            inputs, real = _padded(features([made[i] for i in chosen]), sizes)
            wanted, _ = _padded(np.concatenate([labels[i] for i in chosen])[:, None], sizes)
            step += 1
            for name, slope in model.gradients(inputs, real, wanted[:, :, 0]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                model.weights[name] = (model.weights[name] - 0.01 * change).astype(np.float32)
    return model


def extract_batch(model: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The article's blocks of each page, joined by spaces; empty if it has none."""
    split = [split_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, page in enumerate(split) if page), key=lambda i: len(split[i]))
    for start in range(0, len(order), PAGES_AT_ONCE):
        chosen = order[start : start + PAGES_AT_ONCE]
        sizes = [len(split[i]) for i in chosen]
        odds = model.run(*_padded(features([split[i] for i in chosen]), sizes))
        for column, i in enumerate(chosen):
            texts[i] = " ".join(text for (_, text, _), score in zip(split[i], odds[:, column]) if score > 0)
    return texts


def extract(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """The ``keep`` columns of every page and ``text``, its article."""
    shared = pages.sparkSession.sparkContext.broadcast(train())
    rows = pages.select(F.struct(*keep).alias("kept"), F.col(html_column).alias("html"))
    schema = T.StructType([rows.schema["kept"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html"):
            texts = extract_batch(shared.value, batch["html"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(texts, pa.string())], names=["kept", "text"])

    return rows.mapInArrow(run, schema).select("kept.*", "text")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length. Null and empty pages have an empty text."""
    texts = extract(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
