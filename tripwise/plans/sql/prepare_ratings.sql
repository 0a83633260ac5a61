@prepared_ratings
