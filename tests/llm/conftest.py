import pytest

from sparkworks.llm.queries import read_table
from sparkworks.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def sample_documents(spark, data_dir):
    return read_table(spark, data_dir, "documents").collect()


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return {row.doc_id: row.text for row in sample_documents}
