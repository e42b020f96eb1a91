SELECT message, term, count FROM term_counts
