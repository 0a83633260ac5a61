"""DataFrame-in, DataFrame-out building blocks.

Every operator keys its groups, joins and windows on ``region_id`` as well:
regions are prepared, fitted and ranked independently.
"""
