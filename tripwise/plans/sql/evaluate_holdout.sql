@holdout_lists
