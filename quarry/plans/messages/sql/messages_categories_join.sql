SELECT id, message, original, genre, categories FROM joined
