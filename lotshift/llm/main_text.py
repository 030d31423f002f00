"""Main text of web pages, by a linear-chain conditional random field.

A page is a chain of text blocks, each of them main text or not.  The elements
around a block and its own length, links and punctuation speak for either, and so
does what the block before is.  The weights are learned from labelled pages, and
the most likely chain of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from lotshift.llm.example_pages import example_pages
from lotshift.llm.page_blocks import Block, read_blocks
from lotshift.llm.text_arrays import slices

STEPS, RATE, DECAY = 300, 0.1, 0.002


def own_features(block: Block) -> tuple[str, ...]:
    """What a block's own text tells, as names that no element has."""
    words = block.text.count(" ") + 1
    return (
        "any block", f"words {min(words.bit_length(), 7)}", f"links {round(block.links * 3)}",
        f"ends {block.text[-1] in '.!?…:\"”»'}", f"commas {',' in block.text}", f"sign {block.text[0] in '©®™'}")


@dataclass
class BlockLabeller:
    """``weights`` speak for main text; ``steps[follows][before][now]`` score neighbours, with 1 for main text."""

    weights: dict[str, float]
    steps: list[list[list[float]]]

    def label(self, blocks: Sequence[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        other, main = 0.0, 0.0
        came_from: list[tuple[bool, bool]] = []
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in own_features(block)) + sum(self.weights.get(f, 0.0) for f in sorted(block.inside))
            if k:
                (oo, om), (mo, mm) = self.steps[block.follows]
                came_from.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        now = main > other
        labels = [now]
        for choice in reversed(came_from):
            now = choice[now]
            labels.append(now)
        return labels[::-1] if blocks else []


def learn_labeller(pages: Sequence[Sequence[tuple[Block, bool]]]) -> BlockLabeller:
    """Fit the weights to labelled pages by maximum likelihood, with gradients from the forward-backward algorithm."""
    pages = [page for page in pages if page]
    names = {name: k for k, name in enumerate(sorted({f for page in pages for b, _ in page for f in (*own_features(b), *b.inside)}))}
    longest = max(map(len, pages), default=0)
    shape = (len(pages), longest)
    holds = np.zeros((*shape, len(names)), np.float32)
    truth, follows, real = np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape, bool)
    for i, page in enumerate(pages):
        for j, (block, is_main) in enumerate(page):
            holds[i, j, [names[f] for f in (*own_features(block), *block.inside)]] = 1
            truth[i, j], follows[i, j], real[i, j] = is_main, block.follows, True

    rows = holds[real]
    known_steps = np.zeros((2, 2, 2))
    linked = real[:, 1:]
    np.add.at(known_steps, (follows[:, 1:][linked], truth[:, :-1][linked], truth[:, 1:][linked]), 1)
    # Weights of names first, then the eight steps.
    values = np.zeros(len(names) + 8)
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        steps = values[-8:].reshape(2, 2, 2)
        score = np.zeros((*shape, 2))
        score[..., 1][real] = rows @ values[:-8].astype(np.float32)
        between = np.where(real[:, :, None, None], steps[follows], [[0.0, -1e9], [0.0, -1e9]])  # padding is never main text
        forward, backward = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            forward[:, j] += np.logaddexp(forward[:, j - 1, :1] + between[:, j, 0], forward[:, j - 1, 1:] + between[:, j, 1])
        for j in range(longest - 2, -1, -1):
            after = between[:, j + 1] + (score[:, j + 1] + backward[:, j + 1])[:, None]
            backward[:, j] = np.logaddexp(after[..., 0], after[..., 1])
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1]) if longest else np.zeros(0)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        pairs = np.exp(forward[:, :-1, :, None] + between[:, 1:] + (score + backward)[:, 1:, None] - total[:, None, None, None])
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, follows[:, 1:][linked], pairs[linked])
        gradient = np.r_[(truth[real] - main[real]) @ rows, (known_steps - expected).ravel()] / len(rows) - DECAY / 10 * values
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values += RATE * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller({name: float(values[k]) for name, k in names.items()}, values[-8:].reshape(2, 2, 2).tolist())


def labelled_blocks(html: str, mark: str = "data-main") -> list[tuple[Block, bool]]:
    """The blocks of a page on which the elements of main text have the attribute ``mark``."""
    # The attribute becomes a class, so that the blocks show it; the learner does not see it.
    blocks = read_blocks(html.replace(f" {mark}>", ' class="labelledmain">'))
    plain = read_blocks(html)
    return [(block, "labelledmain" in marked.inside) for block, marked in zip(plain, blocks)]


@lru_cache(maxsize=1)
def default_labeller() -> BlockLabeller:
    """A labeller that knows common page layouts."""
    return learn_labeller([labelled_blocks(page) for page in example_pages()])


def main_text(html: str | None, labeller: BlockLabeller) -> str:
    """The blocks of main text in page order, with an empty line between them."""
    blocks = read_blocks(html, labeller.weights)
    return "\n\n".join(block.text for block, is_main in zip(blocks, labeller.label(blocks)) if is_main)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, html_column: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article without menus, adverts, notices, forms, comments and the like.

    Character references are decoded and white space inside a block becomes one
    space.  A page that is NULL or empty, or without main text, has an empty text.
    A column named ``main_text`` is replaced; all others stay as they are.
    """
    others = pages.drop("main_text")
    sent = pages.sparkSession.sparkContext.broadcast(labeller or default_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_column):
                texts = [main_text(html, sent.value) for html in part.column(html_column).to_pylist()]
                yield part.append_column("main_text", pa.array(texts, pa.string()))

    return others.mapInArrow(run, StructType([*others.schema.fields, StructField("main_text", StringType())]))
