import random
from array import array

import numpy as np
from tokenizers import Tokenizer

from depthkit.llm.token_files import pack_blocks, read_token_files, unpack_blocks, write_token_files


def test_blocks_give_back_all_ids():
    draw = random.Random(3)
    for size in (0, 1, 255, 256, 257, 5000):
        for top in (0, 1, 200, 50_000, 2**32 - 1):
            ids = np.array([draw.randint(0, top if draw.random() < 0.05 else top // 900) for _ in range(size)], "<u4")
            assert unpack_blocks(pack_blocks(ids)).tolist() == ids.tolist()


def test_usual_ids_take_few_bits_and_outliers_are_patched():
    ids = np.full(2560, 40_000, "<u4")
    ids[::100] = 7  # so the least id is far below most others
    ids[5::100] = 49_000
    assert unpack_blocks(pack_blocks(ids)).tolist() == ids.tolist()
    even = np.arange(2560, dtype="<u4") % 4 + 1000
    even[::50] = 49_000
    assert len(pack_blocks(even)) < 2560 * 0.5


def test_documents_come_back_in_order(spark, documents, tokenizer_dir, tmp_path):
    rows = [(i * 7 % 200, f"Word {i}, and so on. " * (i % 13)) for i in range(200)] + [(300, None), (301, "")]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    write_token_files(documents(rows), str(tmp_path / "ids"), path)
    out = {row.doc_id: row for row in read_token_files(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows):
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        assert (out[doc_id].start, out[doc_id].n_tokens) == (start, len(ids))
        assert bytes(out[doc_id].ids) == ids.tobytes()
        start += len(ids)


def test_no_documents(spark, documents, tokenizer_dir, tmp_path):
    write_token_files(documents([]), str(tmp_path / "ids"), f"{tokenizer_dir}/word_bpe_49k.json")
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
