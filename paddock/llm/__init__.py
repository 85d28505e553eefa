"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, mixing and sharding of documents as Spark jobs."""
