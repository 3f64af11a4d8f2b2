"""Jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet table per input (``hourly_quotes``,
``minute_messages``, ``quote_responses``, ``post_archive``,
``post_messages``, ``lexicon``, ``modifier_words``).
"""
