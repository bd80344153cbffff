import base64

import pyarrow as pa

from loadwright.llm.byte_bpe import ByteBpe


def test_decoding_does_not_build_the_encoder():
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    bpe = ByteBpe(ranks)
    assert bpe.decode(pa.array([[104, 105], []], pa.list_(pa.int32()))).to_pylist() == [b"hi", b""]
    assert "encoding" not in vars(bpe)
    assert bpe.encode("hi").tolist() == [104, 105]
