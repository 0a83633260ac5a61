@labels
