"""Jobs that train models on manual labels, on the overlap between sources, or on titles alone.

The most recent labels are always held out as the ``test`` split, so each result shows how well
its model performs on unseen data.
"""
