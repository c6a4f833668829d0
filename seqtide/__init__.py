"""seqtide: Spark DataFrame jobs for token-sequence and text corpora.

The library prepares per-user token sequences, labelled review corpora and
character-tagged sentences for model training, fits and applies MLlib
classifiers, and evaluates class and entity predictions.  Every job takes and
returns Spark DataFrames, so the same code runs on a laptop session and on a
cluster.

Layout:

* ``sources``   readers and writers (parquet tables, CSV, text, shards)
* ``functions`` column expressions (text cleaning, labels, score arrays)
* ``operators`` DataFrame-to-DataFrame jobs (profiles, vocabularies, TF-IDF,
  encoding, augmentation, tagging, metrics, vectors, classifiers)
* ``plans``     end-to-end jobs over the named tables, one per query
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
