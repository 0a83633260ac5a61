@predictions
