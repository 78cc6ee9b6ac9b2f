from rfmcat.cli import main

main()
