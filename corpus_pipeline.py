"""From raw documents to packed training sequences.

Each stage gets what its predecessor kept, written as Parquet and read again,
so a lost executor or a restart repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.anomalies import keep_good
from shopledger.llm.common import read_table, saved
from shopledger.llm.mixing import mix_texts
from shopledger.llm.neardups import keep_one_of_each
from shopledger.llm.packing import pack_with_ids
from shopledger.llm.surrogates import without_personal

STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", without_personal),
    ("source mixture", mix_texts),
    ("packing", pack_with_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``: pieces with token ids, sequence and offset."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
