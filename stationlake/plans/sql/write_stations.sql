SELECT * FROM ghcnd_meta
