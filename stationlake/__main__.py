from stationlake.cli import main

main()
