import pytest
from tokenizers import Tokenizer

from skyledger.llm.joins import BROADCAST_ROWS_CONF
from skyledger.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Create a session that forces the code paths for tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_CONF, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
