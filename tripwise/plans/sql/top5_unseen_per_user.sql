@top5_scored
