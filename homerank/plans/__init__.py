"""The jobs: extraction, scoring, refresh and snapshots, search, the seen
list, reports and rankings, each as DataFrame plans."""
