"""Words of texts longer than a block."""

import pyarrow as pa

from fieldpulse.llm.blocks import BLOCK_BYTES, blocks, words


def test_long_texts_give_the_codes_of_short_ones():
    long = "Alpha beta\n" * (BLOCK_BYTES // 4) + "x" * (BLOCK_BYTES + 5) + " alpha"
    short, far = ([w.code for w in map(words, blocks(pa.array([t])))][0] for t in ("alpha beta", long))
    assert len(far) == BLOCK_BYTES // 2 + 2
    assert set(far[:-2:2]) == {short[0]} and set(far[1:-2:2]) == {short[1]}
    assert far[-1] == short[0] and far[-2] not in short
