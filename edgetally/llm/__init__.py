"""Text corpus and embedding preprocessing for language model training.

==================  =====================================================================================
``html_text``       Visible text extraction from HTML, preserving blocks, lists and table alignment
``language``        Language identification using one compression dictionary per language
``simhash``         Near-duplicate document grouping using SimHash and covering bit masks
``line_dedup``      Deduplication of lines, paragraphs and sentence spans
``suffix_dedup``    Deduplication of substrings of a given length using a distributed suffix sort
``mixing``          Upsampling or downsampling of sources to target weights, with a global shuffle
``bpe``             Byte-level BPE encoding and decoding using Spark built-in functions
``packing``         Packing of token ids into fixed-length training sequences
``neighbours``      Approximate nearest neighbour search over learned partitions
``top_k``           Exact top-k inner product search using score histogram refinement
==================  =====================================================================================

Operators take and return DataFrames, and ``queries`` applies each to a folder of tables. When an operator returns
its input columns, an output column replaces any input column of the same name, and the rest pass through unchanged.
Nothing else in the library depends on this subpackage.
"""
