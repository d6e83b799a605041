import numpy as np
import pytest

from basketwave.llm import queries
from basketwave.llm.__main__ import main
from basketwave.llm.vector_codes import Codebooks, decode_vectors
from tests.llm.corpus import collect_by_id, data_folder


def test_verify_detects_corpus_changes_against_saved_manifest(spark, tmp_path):
    folder = data_folder("sf0.001")
    manifest_path = str(tmp_path / "manifest")
    main(["manifest", folder, manifest_path])
    main(["verify", folder, str(tmp_path / "none"), "--manifest", manifest_path])
    docs = queries.read_documents(spark, folder)
    docs.orderBy("doc_id").offset(2).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SystemExit, match="2 document"):
        main(
            [
                "verify",
                str(tmp_path),
                str(tmp_path / "two"),
                "--manifest",
                manifest_path,
            ]
        )


def test_saved_codes_and_codebooks_reconstruct_vectors_with_reported_error(
    spark, tmp_path
):
    folder = data_folder("sf0.001")
    main(["vector-codes", folder, str(tmp_path)])
    codes_df = spark.read.parquet(f"{tmp_path}/codes")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    original = collect_by_id(queries.read_embeddings(spark, folder), "vec_id")
    decoded = collect_by_id(decode_vectors(codes_df, codebooks), "vec_id")
    assert decoded.keys() == original.keys()
    for vec_id, row in decoded.items():
        quantized = np.floor(
            256 * np.array([row.embedding, original[vec_id].embedding])
        )
        assert ((quantized[0] - quantized[1]) ** 2).sum() == row.error
        assert row.embedding == codebooks.decode(row.code).tolist()
