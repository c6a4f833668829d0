"""One job per task over the named tables, each taking ``(spark, folder)``.

* ``users``   user sequences: lengths, labels, profiles, splits, preparation, CSV
* ``tfidf``   bounded vocabularies, TF-IDF features, pruning, keywords, encodings
* ``corpus``  review corpora: cleaning, tokenizing, WordPiece, term statistics,
  augmentation, subsets, shards and corpus file readers
* ``tagging`` tagged sentences, tag schemes, chunks, decoding, pooling, rewriting
* ``scores``  stored class scores: decisions, loss reports, weight search, run history
* ``vectors`` pretrained word vectors
* ``models``  MLlib classifiers and the count-based tagger
* ``ordering`` the ordered scan behind every rank and running count
"""
