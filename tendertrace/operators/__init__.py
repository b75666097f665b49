"""Pure DataFrame operators. None of them triggers a Spark action, except
``graph.connected_components``, which iterates until its labels settle."""
