"""Static analysis of a catalogue of job documents, given as a DataFrame of ``spec_file`` and ``body``. No job is run."""
