"""Queries on ``corpus_lines``, including searches for the phrases in ``search_phrases``."""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.analytics import corpus, topics
from sparkworks.jobs import corpus as jobs
from sparkworks.jobs.incremental import WordIndexTable
from sparkworks.operators import index, search
from sparkworks.plans.staging import scratch_path
from sparkworks.queries import sql
from sparkworks.queries.tables import load_feed, load_lines, table_path
from sparkworks.sources.batches import split_by_range
from sparkworks.sources.lines import read_corpus
from sparkworks.streaming.jobs import stream_word_counts

TABLE = "corpus_lines"

_WORDS = f"""words AS (
    SELECT file_name, line_no, unnest({sql.words("line")}) AS word FROM corpus_lines
)"""
_LINES_WITH_OFFSETS = """placed AS (
    SELECT *, (sum(byte_length) OVER (PARTITION BY file_name ORDER BY line_no)
               - byte_length)::BIGINT AS byte_offset
    FROM (SELECT *, strlen(concat(line, line_end)) AS byte_length FROM corpus_lines)
)"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and write them as text."""
    return jobs.count_words(
        spark, table_path(data_dir, TABLE), scratch_path(spark, "counts")
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts, reading the corpus as a stream."""
    feed = load_feed(spark, data_dir, TABLE)
    return stream_word_counts(spark, feed, scratch_path(spark, "counts")).wait()


WORD_COUNT_SQL = (
    f"WITH {_WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"
)


def word_count_single_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens delimited by single spaces and write (token, count) pairs."""
    output_path = scratch_path(spark, "counts")
    return jobs.count_space_pieces(spark, table_path(data_dir, TABLE), output_path)


SPACE_PIECE_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
      FROM corpus_lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY word
"""


def sorted_word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the word counts globally sorted by word, with each word's position."""
    output_path = scratch_path(spark, "dictionary")
    return jobs.publish_dictionary(spark, table_path(data_dir, TABLE), output_path)


WORD_DICTIONARY_SQL = f"""
SELECT word, row_number() OVER (ORDER BY word) AS position, count FROM ({WORD_COUNT_SQL})
"""


def line_byte_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's byte offset in its file so that readers can seek to it."""
    offsets_df = index.line_offsets(load_lines(spark, data_dir, TABLE))
    return offsets_df.select("file_name", "line_no", "byte_offset", "byte_length")


LINE_OFFSETS_SQL = f"""
WITH {_LINES_WITH_OFFSETS} SELECT file_name, line_no, byte_offset, byte_length FROM placed
"""


def word_postings_true_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flat postings table with the exact byte offset of every word occurrence."""
    output_path = scratch_path(spark, "postings")
    return jobs.build_postings_table(spark, table_path(data_dir, TABLE), output_path)


BYTE_OFFSET_POSTINGS_SQL = rf"""
WITH {_LINES_WITH_OFFSETS},
runs AS (
    SELECT file_name, line_no, byte_offset AS line_start,
           unnest(runs) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\r\n\f]+|[ \t\r\n\f]+') AS runs FROM placed)
)
SELECT file_name,
       (line_start - strlen(word)
        + sum(strlen(word)) OVER (PARTITION BY file_name, line_no ORDER BY place)
       )::BIGINT AS byte_offset,
       line_no, word
FROM runs
QUALIFY regexp_matches(word, '[^ \t\r\n\f]')
"""


def word_postings_nominal_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverted index postings as a flat table for joining or filtering."""
    postings_df = index.word_postings(load_lines(spark, data_dir, TABLE))
    return postings_df.withColumnRenamed("offset", "nominal_offset")


NOMINAL_POSTINGS_SQL = rf"""
WITH {_LINES_WITH_OFFSETS},
tokens AS (
    SELECT file_name, line_no, byte_offset,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT *, {sql.words("line")} AS tokens FROM placed)
),
strides AS (
    SELECT *, 1 + length(regexp_replace(word, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS stride
    FROM (SELECT *, {sql.trim("token")} AS word FROM tokens)
)
SELECT word, file_name, line_no,
       (byte_offset - stride + sum(stride) OVER (PARTITION BY file_name, line_no ORDER BY place)
       )::BIGINT AS nominal_offset
FROM strides
"""


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an inverted index mapping each word to its files and offsets."""
    output_path = scratch_path(spark, "index")
    return jobs.build_inverted_index(spark, table_path(data_dir, TABLE), output_path)


INVERTED_INDEX_SQL = f"""
SELECT word, (position - 1) // 1000 AS block, count(*) AS posting_count,
       string_agg(file_name || ': ' || nominal_offset || ' ', '' ORDER BY position) AS postings
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY file_name, nominal_offset) AS position
      FROM ({NOMINAL_POSTINGS_SQL}))
GROUP BY word, block
"""


def word_index_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the word-to-file index table, merging batches in arrival order."""
    batches = split_by_range(load_lines(spark, data_dir, TABLE), "landed_at", 2)
    return WordIndexTable(spark, scratch_path(spark, "index")).apply(*batches)


WORD_FILE_INDEX_SQL = f"""
WITH {_WORDS}
SELECT word, file_name, count(*) AS occurrences, min(line_no) AS first_line_no
FROM words GROUP BY word, file_name
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their document frequencies."""
    return corpus.get_top_words(_load_corpus(spark, data_dir))


TOP_WORDS_SQL = f"""
WITH {_WORDS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS rank, word, count(*) AS count,
       count(DISTINCT file_name) AS files, count(*) / sum(count(*)) OVER () AS share
FROM words GROUP BY word QUALIFY rank <= 100
"""


def corpus_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line, word, distinct word and byte counts per file."""
    return corpus.summarize_files(_load_corpus(spark, data_dir))


FILE_SUMMARY_SQL = f"""
WITH {_WORDS},
files AS (
    SELECT file_name, count(*) AS lines, sum(strlen(concat(line, line_end)))::BIGINT AS bytes
    FROM corpus_lines GROUP BY file_name
)
SELECT file_name, lines, count(word) AS words, count(DISTINCT word) AS distinct_words, bytes
FROM files LEFT JOIN words USING (file_name) GROUP BY file_name, lines, bytes
"""


def distinctive_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per file by TF-IDF score."""
    return corpus.get_top_tfidf_words(_load_corpus(spark, data_dir))


DISTINCTIVE_WORDS_SQL = f"""
WITH {_WORDS},
scores AS (
    SELECT file_name, word, count(*) AS count,
           count(*) * ln((SELECT count(DISTINCT file_name) FROM words)
                         / count(*) OVER (PARTITION BY word)) AS score
    FROM words GROUP BY file_name, word
)
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word))::INTEGER
       AS rank,
       word, count, score
FROM scores QUALIFY rank <= 5
"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations by scoring frequent bigrams by lift (observed over expected count)."""
    return corpus.find_collocations(_load_corpus(spark, data_dir))


COLLOCATIONS_SQL = f"""
WITH pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
          FROM (SELECT {sql.words("line")} AS words FROM corpus_lines))
    GROUP BY first_word, second_word
)
SELECT *, count * sum(count) OVER () / sum(count) OVER (PARTITION BY first_word)
          / sum(count) OVER (PARTITION BY second_word) AS lift
FROM pairs QUALIFY count >= 5
"""


def keyword_file_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search phrase, return the top ten files by hit count that contain all its words."""
    return search.keyword_search(
        _load_corpus(spark, data_dir), _load_phrases(spark, data_dir)
    )


KEYWORD_SEARCH_SQL = f"""
WITH {_WORDS},
keywords AS (
    SELECT phrase_id, len(wanted) AS needed, unnest(wanted) AS word
    FROM (SELECT phrase_id, list_distinct({sql.words("phrase")}) AS wanted FROM search_phrases)
)
SELECT phrase_id,
       (row_number() OVER (PARTITION BY phrase_id ORDER BY count(*) DESC, file_name))::INTEGER
       AS rank,
       file_name, count(*) AS hits
FROM keywords JOIN words USING (word)
GROUP BY phrase_id, needed, file_name HAVING count(DISTINCT word) = needed QUALIFY rank <= 10
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search phrase, find all files in which its words appear consecutively."""
    return search.phrase_search(
        _load_corpus(spark, data_dir), _load_phrases(spark, data_dir)
    )


PHRASE_SEARCH_SQL = f"""
WITH places AS (
    SELECT file_name, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, {sql.words("line")} AS words FROM corpus_lines)
),
terms AS (
    SELECT phrase_id, len(words) AS needed, unnest(words) AS word,
           generate_subscripts(words, 1) AS term
    FROM (SELECT *, {sql.words("phrase")} AS words FROM search_phrases)
)
SELECT phrase_id, file_name, count(*) AS matches, min(line_no) AS first_line_no
FROM (SELECT phrase_id, file_name, line_no FROM places JOIN terms USING (word)
      GROUP BY phrase_id, needed, file_name, line_no, place - term HAVING count(*) = needed)
GROUP BY phrase_id, file_name
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and in the whole corpus."""
    return corpus.estimate_vocabulary_sizes(_load_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that each make up at least 0.1% of the corpus, with approximate counts."""
    return corpus.estimate_frequent_words(_load_corpus(spark, data_dir))


def file_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files by topic and label each cluster with its most representative words."""
    return topics.cluster_by_topic(_load_corpus(spark, data_dir))


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, TABLE))


def _load_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.schema("phrase_id bigint, phrase string")
    return reader.parquet(table_path(data_dir, "search_phrases"))
