import os

import duckdb
import pytest

TEXT = "doc_id long, text string, doc string, hash long, score double, text_sha256 string, spans int"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns named like those the operators add."""
    def make(*rows):
        return spark.createDataFrame([(i, t, "x", 1, 0.5, "y", 2) for i, t in rows], TEXT)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    from talentlens.llm.tokens import tokenizer_path

    return tokenizer_path()


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Documents with null texts and repeated rows."""
    return os.path.join(data_root, "odd")


def sql_rows(tables_dir, sql, columns):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    return sorted(map(tuple, con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()))
